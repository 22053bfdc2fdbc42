"""Quick holdout experiments: train the general model on folds 2 to 5 and evaluate it on fold 1."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tierwise.models.features import FeatureBuilder
from tierwise.models.general import GeneralClassifier, fit_text_scorers
from tierwise.models.settings import FEATURE_GROUPS, DEFAULT_SETTINGS, ModelSettings
from tierwise.models.validation import choose_fit_parallelism
from tierwise.operators.folds import split_fold
from tierwise.operators.labels import count_rows_per_class
from tierwise.plans.inputs import InputTables
from tierwise.plans.text import VOCABULARY_SIZES
from tierwise.roles import ID_COL, LABEL_COL
from tierwise.session import map_concurrently, create_small_dataframe

HOLDOUT_FOLD = 1


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_fold(
        InputTables(spark, data_dir).stored_training(with_folds=True), HOLDOUT_FOLD
    )


def holdout_train_predict(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the features and model on the training split with early stopping, then predict the holdout visits."""
    return (
        GeneralClassifier(settings)
        .predict_held_out(*_split(spark, data_dir))
        .select(ID_COL, LABEL_COL, "prediction")
    )


def early_stopping_curve(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the holdout error for each boosting round until training stops, flagging the best round."""
    train_df, holdout_df = _split(spark, data_dir)
    curve = GeneralClassifier(settings, validation=holdout_df).fit(train_df).trees.curve
    round_metrics = [
        (
            round_num,
            curve.n_valid,
            n_errors,
            n_errors / curve.n_valid,
            settings.general.max_rounds,
            round_num == curve.best_round,
        )
        for round_num, n_errors in enumerate(curve.n_wrong, 1)
    ]
    schema = "round_num int, n_valid bigint, n_wrong bigint, valid_error double, max_rounds int, is_best boolean"
    return create_small_dataframe(spark, round_metrics, schema)


def vocabulary_size_sweep(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute holdout accuracy per vocabulary size, fitting features once and truncating the vocabulary per model."""
    train_df, holdout_df = _split(spark, data_dir)
    full_feature_model = FeatureBuilder(
        replace(settings.text, max_terms=max(VOCABULARY_SIZES))
    ).fit(train_df)
    n_train = train_df.count()

    def evaluate(vocab_size: int) -> tuple:
        feature_model = full_feature_model.with_max_terms(vocab_size)
        curve = (
            GeneralClassifier(settings, validation=holdout_df, features=feature_model)
            .fit(train_df)
            .trees.curve
        )
        return (
            vocab_size,
            len(feature_model.term_names),
            n_train,
            curve.n_valid,
            curve.best_n_correct,
            curve.best_accuracy,
        )

    schema = "max_terms int, n_terms int, n_train bigint, n_valid bigint, n_correct bigint, accuracy double"
    return create_small_dataframe(
        spark,
        map_concurrently(
            spark, evaluate, VOCABULARY_SIZES, choose_fit_parallelism(spark, n_train)
        ),
        schema,
    )


def feature_group_ablation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare holdout accuracy using all features, complaint text only, and no complaint text."""
    train_df, holdout_df = _split(spark, data_dir)
    feature_model = FeatureBuilder(settings.text).fit(train_df)
    n_train = train_df.count()
    holdout_class_counts = count_rows_per_class(holdout_df)
    # Text scores depend only on the terms, so all feature groups that include terms share the scorers.
    scorers = fit_text_scorers(
        train_df, feature_model, count_rows_per_class(train_df), settings.text_scorer
    )

    def evaluate(group: str) -> tuple:
        group_settings = replace(settings, feature_group=group)
        classifier = GeneralClassifier(
            group_settings,
            validation=holdout_df,
            features=feature_model,
            text_scorers=scorers,
        )
        curve = classifier.fit(train_df).trees.curve
        baseline_accuracy = max(holdout_class_counts.values()) / curve.n_valid
        return (
            group,
            n_train,
            curve.n_valid,
            baseline_accuracy,
            curve.best_n_correct,
            curve.best_accuracy,
        )

    return create_small_dataframe(
        spark,
        map_concurrently(
            spark, evaluate, FEATURE_GROUPS, choose_fit_parallelism(spark, n_train)
        ),
        "feature_group string, n_train bigint, n_valid bigint, baseline_accuracy double, "
        "n_correct bigint, accuracy double",
    )

"""Five-fold cross-validation jobs: scoring, run logging and error analysis."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.columns import sum_or_zero
from tierwise.models.cascade import CascadeClassifier
from tierwise.models.features import FeatureBuilder
from tierwise.models.general import GeneralClassifier
from tierwise.models.settings import DEFAULT_SETTINGS, ModelSettings
from tierwise.models.validation import Fold, evaluate_folds, out_of_fold_predictions
from tierwise.operators import baseline, evaluation
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.session import (
    materialize,
    create_scratch_dir,
    run_concurrently,
    create_small_dataframe,
)
from tierwise.sources.reports import write_report
from tierwise.sources.run_log import log_run, require_log_folder, build_run_record
from tierwise.sources.tables import write_table


def predict_out_of_fold(
    folds_df: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the general model's out-of-fold predictions, refitting features and trees on each training split.

    During training, the held-out rows are used only for early stopping.
    """
    feature_models = FeatureBuilder(settings.text).fit_outside_folds(folds_df)

    def predict_fold(fold: Fold) -> DataFrame:
        return GeneralClassifier(
            settings, features=feature_models[fold.number]
        ).predict_held_out(fold.fitting, fold.held_out)

    return evaluate_folds(folds_df, predict_fold)


def score_and_log(
    predictions: DataFrame,
    log_dir: str,
    run_name: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Score out-of-fold predictions and append the run to the log. Call this as the final step of a run."""
    scores = materialize(evaluation.fold_scores(predictions, weight))
    log_run(build_run_record(scores), log_dir, run_name)
    return scores


def write_error_tables(predictions: DataFrame, output_dir: str) -> int:
    """Write error counts per text (descending) and per acuity pair, then report and return the total."""
    confusion_df, _ = run_concurrently(
        predictions.sparkSession,
        lambda: write_table(
            evaluation.confusion_pairs(predictions), output_dir, "confusion_pairs"
        ),
        lambda: write_table(
            evaluation.errors_by_text(predictions).orderBy("error_rank"),
            output_dir,
            "errors_by_text",
        ),
    )
    (total,) = write_report(
        confusion_df.agg(sum_or_zero("n_errors").alias("n_errors")),
        output_dir,
        "total_errors",
    )
    return total.n_errors


def run_cross_validation(
    spark: SparkSession,
    input_dir: str,
    log_dir: str | None = None,
    run_name: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the general model with stratified five-fold cross-validation and log the run.

    An interrupted run logs nothing. Pass a ``run_name`` to make retries idempotent, so the run is
    logged once even if the first attempt failed after logging.
    """
    log_dir = log_dir or create_scratch_dir(spark, "run-log")
    require_log_folder(spark, log_dir)
    folds_df = InputTables(spark, input_dir).stored_training(with_folds=True)
    return score_and_log(predict_out_of_fold(folds_df, settings), log_dir, run_name)


def find_stopping_rounds(
    spark: SparkSession, input_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the general model's best number of boosting rounds per fold, using early stopping on validation error."""
    folds_df = InputTables(spark, input_dir).stored_training(with_folds=True)
    feature_models = FeatureBuilder(settings.text).fit_outside_folds(folds_df)

    def evaluate_early_stopping(fold: Fold) -> DataFrame:
        classifier = GeneralClassifier(
            settings, validation=fold.held_out, features=feature_models[fold.number]
        )
        curve = classifier.fit(fold.fitting).trees.curve
        round_stats = curve.n_wrong, curve.best_round, len(curve.n_wrong)
        return create_small_dataframe(
            spark,
            [(fold.fitting.count(), curve.n_valid, *round_stats, curve.best_accuracy)],
            "n_train long, n_valid long, wrong_by_round array<long>, best_round int, last_round int, accuracy double",
        )

    fold_results = evaluate_folds(folds_df, evaluate_early_stopping)
    return fold_results.select("fold", *fold_results.drop("fold").columns)


def cross_validate_lookup(
    spark: SparkSession,
    input_dir: str,
    log_dir: str | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Score the model-free lookup baseline on the same folds, and log the run."""
    predictions = baseline.predict_out_of_fold_groups(
        InputTables(spark, input_dir).folded_texts
    )
    scores = score_and_log(
        predictions,
        log_dir or create_scratch_dir(spark, "run-log"),
        run_name,
        weight="n_rows",
    )
    return scores.drop("n_train").withColumnRenamed("accuracy", "fold_score")


def run_error_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict every training visit out of fold, and write the misclassifications by complaint and acuity pair."""
    output_dir = output_dir or create_scratch_dir(spark, "errors")
    predictions = predict_out_of_fold(
        InputTables(spark, input_dir).stored_training(output_dir, with_folds=True),
        settings,
    )
    write_error_tables(predictions, output_dir)
    return evaluation.with_error_flag(
        predictions.select(ID_COL, "fold", TEXT_COL, LABEL_COL, "prediction")
    )


def cross_validate_cascade(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate the full three-tier predictor, refitting every tier in each fold."""
    output_dir = output_dir or create_scratch_dir(spark, "cascade-validation")
    folds_df = InputTables(spark, input_dir).stored_training(
        output_dir, with_folds=True
    )
    feature_models = FeatureBuilder(settings.text).fit_outside_folds(folds_df)

    def build_cascade(fold: Fold) -> CascadeClassifier:
        return CascadeClassifier(
            settings,
            general=GeneralClassifier(settings, features=feature_models[fold.number]),
        )

    predictions = out_of_fold_predictions(folds_df, build_cascade).withColumnRenamed(
        "lookup_label", "lookup_acuity"
    )
    write_report(evaluation.fold_scores(predictions), output_dir, "accuracy_per_fold")
    write_report(
        evaluation.compute_accuracy(predictions, "tier"),
        output_dir,
        "accuracy_per_tier",
    )
    return predictions.select(
        ID_COL, "fold", LABEL_COL, "tier", "lookup_acuity", "prediction"
    )

"""Individual feature engineering steps, each fitted on training data only."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.columns import quoted
from tierwise.models.encoder import FrequencyEncoder
from tierwise.models.features import FeatureBuilder
from tierwise.models.imputer import MedianImputer
from tierwise.operators import categories, enrich, labels, medians
from tierwise.operators.folds import N_FOLDS
from tierwise.plans.inputs import InputTables
from tierwise.roles import (
    FEATURE_ROLES,
    ID_COL,
    LABEL_COL,
    INTERACTION_FEATURES,
    TEXT_COL,
    VISIT_ROLES,
    VITALS,
)
from tierwise.session import materialize, materialize_as_parquet, run_concurrently


def _get_columns_by_role(df: DataFrame, *roles: str) -> list[str]:
    return VISIT_ROLES.columns(df.schema, *roles)


def enrich_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined complaint and history columns for all training and test visits, with match flags."""
    inputs = InputTables(spark, data_dir)
    visits_df = enrich.union_splits(inputs.visits_train, inputs.visits_test)
    enriched_df = enrich.enrich(
        visits_df, inputs.chief_complaints, inputs.patient_history, mark_matches=True
    )
    return enriched_df.select(
        "split",
        ID_COL,
        LABEL_COL,
        "has_complaint",
        "has_history",
        TEXT_COL,
        *_get_columns_by_role(enriched_df, "flag")
    )


def leak_free_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, raw features and label of the enriched training rows, excluding outcomes, site and nurse."""
    inputs = InputTables(spark, data_dir)
    enriched_df = inputs.enriched(inputs.training)
    return enriched_df.select(
        ID_COL,
        *map(quoted, _get_columns_by_role(enriched_df, *FEATURE_ROLES)),
        LABEL_COL
    )


def vital_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact training median of each vital sign."""
    train_df = InputTables(spark, data_dir).training
    return medians.build_median_table(train_df, _get_columns_by_role(train_df, "vital"))


def approx_vital_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training median of each vital sign in a single scan."""
    train_df = InputTables(spark, data_dir).training
    return medians.build_approximate_median_table(
        train_df, _get_columns_by_role(train_df, "vital")
    )


def impute_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing vital signs in the test visits with the training medians."""
    inputs = InputTables(spark, data_dir)
    imputer = MedianImputer(VITALS).fit(inputs.training)
    return imputer.transform(
        inputs.visits_test.select(
            ID_COL, *imputer.medians, imputer.n_filled().alias("n_filled")
        )
    )


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction features and illness burden for all visits, after imputing vital signs."""
    inputs = InputTables(spark, data_dir)
    factor_cols = {name for _, *pair in INTERACTION_FEATURES for name in pair}
    imputer = MedianImputer([name for name in VITALS if name in factor_cols]).fit(
        inputs.training
    )
    visits_df = enrich.enrich(
        enrich.union_splits(inputs.training, inputs.visits_test),
        None,
        inputs.patient_history,
    )
    derived_cols = enrich.build_derived_columns(visits_df.columns)
    return (
        imputer.transform(visits_df)
        .withColumns(derived_cols)
        .select("split", ID_COL, *derived_cols)
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each categorical value in the training data."""
    train_df = InputTables(spark, data_dir).training
    return categories.category_shares(
        train_df, _get_columns_by_role(train_df, "category")
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test visits' categorical columns with their training frequencies."""
    inputs = InputTables(spark, data_dir)
    encoder = FrequencyEncoder(_get_columns_by_role(inputs.training, "category")).fit(
        inputs.training
    )
    encoded_df = encoder.transform(inputs.visits_test)
    return encoded_df.select(
        ID_COL,
        *map(quoted, encoder.output_columns),
        encoder.n_unseen().alias("n_unseen")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weight for each training visit that balances the acuity classes."""
    return labels.with_class_weights(
        InputTables(spark, data_dir).visits_train.select(ID_COL, LABEL_COL)
    )


def feature_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the test visits' assembled feature vectors, with feature names."""
    inputs = InputTables(spark, data_dir)
    model = FeatureBuilder().fit(inputs.enriched(inputs.training))
    return model.entries(
        model.assemble(model.transform(inputs.enriched(inputs.visits_test)))
    )


def out_of_fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and encode each training visit using out-of-fold medians and category frequencies."""
    folds_df = InputTables(spark, data_dir).folded
    vital_cols = _get_columns_by_role(folds_df, "vital")
    category_cols = _get_columns_by_role(folds_df, "category")
    df = materialize_as_parquet(
        folds_df.select(ID_COL, "fold", *vital_cols, *map(quoted, category_cols))
    )
    fill_values, frequencies_df = run_concurrently(
        spark,
        lambda: medians.compute_out_of_fold_medians(df, vital_cols, N_FOLDS),
        lambda: materialize(
            categories.compute_out_of_fold_frequencies(df, category_cols, N_FOLDS)
        ),
    )
    encoded_df = categories.encode_by_fold(
        medians.impute_by_fold(df, fill_values), frequencies_df, category_cols, ID_COL
    )
    return encoded_df.select(
        ID_COL,
        "fold",
        *vital_cols,
        *(quoted(name + categories.ENCODED_SUFFIX) for name in category_cols)
    )

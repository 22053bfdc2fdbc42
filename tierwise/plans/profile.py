"""Data profiling and data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from tierwise.operators import checks, profile, signal, sketches
from tierwise.operators.enrich import with_text
from tierwise.plans.inputs import InputTables
from tierwise.roles import ACUITIES, ID_COL, LABEL_COL, TEXT_COL, VITALS
from tierwise.session import materialize, materialize_as_parquet
from tierwise.sources.schemas import SCORE_COLUMNS

# The diagnosis on the boundary between acuity 1 and 2, and the scores that separate the two classes.
DEFAULT_COHORT_PATTERN = "glaucoma"
COHORT_ACUITIES = (1, 2)
COHORT_SCORE_COLUMNS = ("news2_score", "gcs_total", "pain_score")

PROFILED_TABLES = ("visits_train", "visits_test", "chief_complaints", "patient_history")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the visit tables and their side tables."""
    inputs = InputTables(spark, data_dir)
    return profile.get_table_shapes(
        {name: getattr(inputs, name) for name in PROFILED_TABLES}
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three labelled visits by id."""
    return profile.preview(InputTables(spark, data_dir).visits_train)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per acuity, including invalid labels, and flag the majority class."""
    return profile.compute_class_distribution(
        InputTables(spark, data_dir).visits_train, LABEL_COL
    )


def missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's missing rate in the training and test visits to detect drift."""
    inputs = InputTables(spark, data_dir)
    train_rates = profile.compute_missing_rates(inputs.visits_train).select(
        "column_name", col("missing_rate").alias("train_rate")
    )
    test_rates = profile.compute_missing_rates(inputs.visits_test).select(
        "column_name", col("missing_rate").alias("test_rate")
    )
    return train_rates.join(test_rates, "column_name", "left")


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 training columns with the most missing values."""
    return profile.get_top_missing_columns(InputTables(spark, data_dir).visits_train)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role, missing count and distinct count of each column in the enriched training table."""
    inputs = InputTables(spark, data_dir)
    return profile.describe_columns(inputs.enriched(inputs.visits_train))


def class_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three complaint texts for each acuity."""
    inputs = InputTables(spark, data_dir)
    return profile.get_class_examples(inputs.with_text(inputs.training))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-bin histograms of every vital sign and score for each acuity."""
    return profile.compute_class_histograms(
        InputTables(spark, data_dir).visits_train, VITALS + SCORE_COLUMNS, ACUITIES
    )


def _load_cohort(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    """Load the training visits whose complaint matches ``pattern``. Complaints are filtered before any shuffle."""
    inputs = InputTables(spark, data_dir)
    return with_text(
        inputs.training, profile.filter_cohort(inputs.chief_complaints, pattern)
    ).filter(isnotnull(TEXT_COL))


def cohort_visits(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_COHORT_PATTERN
) -> DataFrame:
    """Return the training visits whose complaint mentions a diagnosis, with their text and clinical scores."""
    return _load_cohort(spark, data_dir, pattern).select(
        ID_COL, LABEL_COL, TEXT_COL, *COHORT_SCORE_COLUMNS
    )


def cohort_profile(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_COHORT_PATTERN
) -> DataFrame:
    """Count the visits whose complaint mentions a diagnosis, grouped by acuity."""
    return profile.cohort_profile(_load_cohort(spark, data_dir, pattern))


def cohort_histograms(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_COHORT_PATTERN
) -> DataFrame:
    """Compute NEWS2, GCS and pain score histograms for acuity 1 and 2 within a diagnosis cohort."""
    cohort = materialize(cohort_visits(spark, data_dir, pattern).drop(ID_COL, TEXT_COL))
    return profile.compute_class_histograms(
        cohort, COHORT_SCORE_COLUMNS, COHORT_ACUITIES
    )


def distinct_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct complaint texts per site."""
    inputs = InputTables(spark, data_dir)
    texts = inputs.with_text(inputs.training)
    return texts.groupBy("site_id").agg(
        count(TEXT_COL).alias("n_rows"), count_distinct(TEXT_COL).alias("n_texts")
    )


def approx_distinct_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the count of distinct complaint texts per site and overall, to size the lookup table."""
    inputs = InputTables(spark, data_dir)
    return sketches.approximate_distinct_texts(
        inputs.with_text(inputs.training), TEXT_COL, "site_id"
    )


def check_label_range(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that every label is between 1 and 5. If ``strict``, a failed check raises with the observed range."""
    return checks.check_label_range(InputTables(spark, data_dir).visits_train, strict)


def check_side_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the complaint and history tables for duplicate, orphaned and missing join keys."""
    inputs = InputTables(spark, data_dir)
    side_tables = {
        "chief_complaints": inputs.chief_complaints,
        "patient_history": inputs.patient_history,
    }
    return checks.check_side_table_keys(
        side_tables, inputs.visits_train, inputs.visits_test
    )


def column_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each column alone predicts acuity out of fold, to find lookup keys, leakage and identifiers."""
    inputs = InputTables(spark, data_dir)
    train_df = materialize_as_parquet(
        inputs.enriched(inputs.training).join(
            inputs.folded.select(ID_COL, "fold"), ID_COL
        )
    )
    return signal.compute_column_signal(
        train_df,
        [name for name in train_df.columns if name not in (ID_COL, LABEL_COL, "fold")],
    )

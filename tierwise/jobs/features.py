"""Write the feature tables for training and test visits, and the fitted state they share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tierwise.functions.numbers import array_sum
from tierwise.functions.vectors import active_values
from tierwise.models.features import FeatureBuilder, FeatureModel
from tierwise.models.settings import DEFAULT_SETTINGS, ModelSettings
from tierwise.models.tfidf import TFIDF_COL
from tierwise.plans.inputs import InputTables
from tierwise.session import create_scratch_dir, run_concurrently
from tierwise.sources import files
from tierwise.sources.tables import write_table

FEATURE_STATE_DIR = "feature_state"


def _write_features(
    model: FeatureModel, visits: DataFrame, output_dir: str, table_name: str
) -> DataFrame:
    """Write all features and return those that depend on fitting, with TF-IDF reduced to a term count and sum."""
    features_df = write_table(
        model.transform(visits).drop(model.roles.text), output_dir, table_name
    )
    passthrough_cols = set(model.numbers) - set(model.imputer.medians)
    weights = active_values(col(TFIDF_COL))
    return features_df.withColumns(
        {"tfidf_terms": size(weights), "tfidf_sum": array_sum(weights)}
    ).drop(TFIDF_COL, *passthrough_cols)


def fit_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit medians, category frequencies and the vocabulary, and write ``feature_state`` and ``train_features``."""
    inputs, output_dir = InputTables(
        spark, input_dir
    ), output_dir or create_scratch_dir(spark, "features")
    train_df = inputs.stored_training(output_dir)
    model = FeatureBuilder(settings.text).fit(train_df)
    features_df, _ = run_concurrently(
        spark,
        lambda: _write_features(model, train_df, output_dir, "train_features"),
        lambda: model.save(spark, files.join(output_dir, FEATURE_STATE_DIR)),
    )
    return features_df


def apply_features(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``test_features`` using a saved ``feature_state``. Nothing is fitted on the test visits.

    If ``state_dir`` is not given, the state is first fitted on the training visits and saved.
    """
    inputs = InputTables(spark, input_dir)
    output_dir = output_dir or create_scratch_dir(spark, "features")
    if state_dir is None:
        state_dir = files.join(output_dir, FEATURE_STATE_DIR)
        FeatureBuilder().fit(inputs.enriched(inputs.training)).save(spark, state_dir)
    model = FeatureModel.load(spark, state_dir)
    return _write_features(
        model, inputs.enriched(inputs.visits_test), output_dir, "test_features"
    )

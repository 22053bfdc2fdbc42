"""Queries on how well complaint text alone determines acuity, and which tier each new visit is routed to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierwise.models.lookup import Router
from tierwise.operators import lookup
from tierwise.operators.lookup import GENERAL_TIER, LOOKUP_TIER, SPECIALIST_TIER
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL


def acuities_per_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and distinct acuity count for each training text."""
    return InputTables(spark, data_dir).lookup.select(
        TEXT_COL, "n_rows", col("n_labels").alias("n_acuities")
    )


def ambiguity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training texts with a single acuity and those with multiple acuities."""
    return lookup.summarize_ambiguity(InputTables(spark, data_dir).lookup)


def lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup tier's mapping from text to acuity, for texts with exactly one distinct acuity."""
    unambiguous_df = InputTables(spark, data_dir).lookup.filter(
        col("tier") == LOOKUP_TIER
    )
    return unambiguous_df.select(
        TEXT_COL, col("lookup_label").alias(LABEL_COL), "n_rows"
    )


def ambiguous_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts with multiple acuities and their visit counts per acuity."""
    acuity_count_cols = [
        col(name).alias(f"n_acuity_{acuity}")
        for acuity, name in lookup.get_label_count_names().items()
    ]
    ambiguous_df = InputTables(spark, data_dir).lookup.filter(
        col("tier") == SPECIALIST_TIER
    )
    return ambiguous_df.select(
        TEXT_COL, col("n_labels").alias("n_acuities"), "n_rows", *acuity_count_cols
    )


def _route_test_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return (
        Router()
        .fit(inputs.with_text(inputs.training))
        .transform(inputs.with_text(inputs.visits_test))
    )


def cascade_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test visit's tier, lookup prediction and count of matching training rows."""
    routed_df = _route_test_visits(spark, data_dir)
    return routed_df.select(
        ID_COL, "tier", col("lookup_label").alias("lookup_acuity"), "n_seen"
    )


def settled_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test visits routed to the lookup tier, with their text and prediction."""
    lookup_tier_df = _route_test_visits(spark, data_dir).filter(
        col("tier") == LOOKUP_TIER
    )
    return lookup_tier_df.select(
        ID_COL, TEXT_COL, col("lookup_label").alias("prediction")
    )


def ambiguous_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test visits routed to the specialist model, with their text."""
    inputs = InputTables(spark, data_dir)
    router = Router().fit(inputs.with_text(inputs.training))
    return router.ambiguous(inputs.with_text(inputs.visits_test)).select(
        ID_COL, TEXT_COL
    )


def unresolved_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test visits that fall back to the general model because their text is unseen or missing."""
    return (
        _route_test_visits(spark, data_dir)
        .filter(col("tier") == GENERAL_TIER)
        .select(ID_COL, TEXT_COL)
    )


def tier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test visits covered by the lookup table and those routed to each model."""
    inputs = InputTables(spark, data_dir)
    return lookup.compute_tier_coverage(
        inputs.with_text(inputs.visits_test), inputs.lookup
    )


def unseen_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test complaint texts that do not appear in the training data."""
    inputs = InputTables(spark, data_dir)
    return lookup.find_unseen_texts(inputs.with_text(inputs.visits_test), inputs.lookup)

"""Exact-match label lookup on complaint text, and routing to prediction tiers.

The lookup is built from *label counts*: one row per non-null text, with its number of training
rows for each label. Counts are additive, so they can be merged and corrected incrementally.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from tierwise.functions.columns import count_true, quoted, sum_or_zero
from tierwise.operators.labels import filter_valid_labels
from tierwise.roles import VISIT_ROLES, Roles

# Tiers for texts with exactly one, multiple and no known labels, respectively.
LOOKUP_TIER = 1
SPECIALIST_TIER = 2
GENERAL_TIER = 3


def get_label_count_names(roles: Roles = VISIT_ROLES) -> dict[int, str]:
    """Return the count column name for each label."""
    return {label: f"n_label_{label}" for label in roles.labels}


def count_labels(
    df: DataFrame, roles: Roles = VISIT_ROLES, weight: str | None = None
) -> DataFrame:
    """Count valid labels for each non-null text. A ``weight`` of -1 retracts a row."""
    label = col(roles.label)
    row_weight = col(weight) if weight else lit(1)
    counts = [
        sum_or_zero(when(label == value, row_weight)).alias(name)
        for value, name in get_label_count_names(roles).items()
    ]
    return (
        filter_valid_labels(df, roles)
        .filter(isnotnull(roles.text))
        .groupBy(roles.text)
        .agg(*counts)
    )


def merge_label_counts(counts: DataFrame, roles: Roles = VISIT_ROLES) -> DataFrame:
    """Sum partial label counts into one row per text."""
    return counts.groupBy(roles.text).agg(
        *(F.sum(name).alias(name) for name in get_label_count_names(roles).values())
    )


def build_lookup_entries(counts: DataFrame, roles: Roles = VISIT_ROLES) -> DataFrame:
    """Add ``n_rows``, ``n_labels``, ``tier`` and ``lookup_label`` (tier 1 only) to the label counts."""
    count_columns = {
        label: col(name) for label, name in get_label_count_names(roles).items()
    }
    has_label = {label: count > 0 for label, count in count_columns.items()}
    n_labels = col("n_labels")
    first_label = coalesce(
        *(when(is_present, label) for label, is_present in has_label.items())
    )
    return counts.withColumns(
        {
            "n_rows": sum(count_columns.values()),
            "n_labels": count_true(has_label.values()),
        }
    ).withColumns(
        {
            "tier": assign_tier(n_labels),
            "lookup_label": when(n_labels == 1, first_label),
        }
    )


def get_entry_schema(roles: Roles = VISIT_ROLES) -> str:
    """Return the DDL schema for tables that store the output of :func:`build_lookup_entries`."""
    count_fields = ", ".join(
        f"{quoted(name)} bigint" for name in get_label_count_names(roles).values()
    )
    return f"{roles.text} string, {count_fields}, n_rows bigint, n_labels int, tier int, lookup_label int"


def assign_tier(n_labels: Column) -> Column:
    """Return the prediction tier for a text with ``n_labels`` distinct training labels."""
    return (
        when(n_labels == 1, LOOKUP_TIER)
        .when(n_labels > 1, SPECIALIST_TIER)
        .otherwise(GENERAL_TIER)
    )


def build_lookup(df: DataFrame, roles: Roles = VISIT_ROLES) -> DataFrame:
    """Build lookup entries from labelled rows. Texts are matched exactly, with no minimum frequency."""
    return build_lookup_entries(count_labels(df, roles), roles)


def _percentage(numerator: Column | str, denominator: Column | str) -> Column:
    return 100 * try_divide(numerator, denominator)


def summarize_ambiguity(entries: DataFrame) -> DataFrame:
    """Return the count and percentage of texts with a single label and with multiple labels."""
    counts = entries.agg(
        F.count("*").alias("n_texts"),
        count_if(col("n_labels") == 1).alias("n_unambiguous"),
        count_if(col("n_labels") > 1).alias("n_ambiguous"),
    )
    kinds = ("unambiguous", "ambiguous")
    return counts.withColumns(
        {f"pct_{kind}": _percentage(f"n_{kind}", "n_texts") for kind in kinds}
    )


def route_groups(
    groups: DataFrame, entries: DataFrame, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Add the ``tier`` and label counts to a table that has only a few rows per text."""
    lookup_df = entries.select(
        roles.text, "tier", *get_label_count_names(roles).values()
    )
    return groups.join(lookup_df, roles.text, "left").fillna({"tier": GENERAL_TIER})


def sum_by_tier(routed_df: DataFrame, **metrics: Column) -> DataFrame:
    """Sum each metric by tier, returning exactly one row per tier, with 0 for empty tiers."""
    tiers = routed_df.sparkSession.range(LOOKUP_TIER, GENERAL_TIER + 1, numPartitions=1)
    return (
        routed_df.select(
            "tier", *(metric.alias(name) for name, metric in metrics.items())
        )
        .unionByName(
            tiers.select(col("id").cast("int").alias("tier")), allowMissingColumns=True
        )
        .groupBy("tier")
        .agg(*(sum_or_zero(name).alias(name) for name in metrics))
    )


def with_percentage(tier_totals: DataFrame) -> DataFrame:
    """Add ``pct_rows`` to the three rows returned by :func:`sum_by_tier`."""
    return tier_totals.withColumn(
        "pct_rows", _percentage("n_rows", F.sum("n_rows").over(Window.partitionBy()))
    )


def compute_tier_coverage(
    df: DataFrame, entries: DataFrame, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Compute the row count, text count and row percentage per tier. Rows are aggregated by text before the join."""
    routed_df = route_groups(df.groupBy(roles.text).count(), entries, roles)
    return with_percentage(
        sum_by_tier(
            routed_df, n_rows=col("count"), n_texts=isnotnull(roles.text).cast("int")
        )
    )


def find_unseen_texts(
    df: DataFrame, entries: DataFrame, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Return the non-null texts with no lookup entry, each with its ``n_rows`` and minimum id."""
    return (
        df.filter(isnotnull(roles.text))
        .groupBy(roles.text)
        .agg(F.count("*").alias("n_rows"), F.min(roles.id).alias(f"first_{roles.id}"))
        .join(entries, roles.text, "left_anti")
    )


def compute_tier_agreement(
    labelled_df: DataFrame, entries: DataFrame, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """For each tier, count the newly labelled rows whose label was previously seen for the same text."""
    routed_df = route_groups(
        labelled_df.groupBy(roles.text, roles.label).count(), entries, roles
    )
    label, count = col(roles.label), col("count")
    prior_count = coalesce(
        *(
            when(label == value, col(name))
            for value, name in get_label_count_names(roles).items()
        )
    )
    tier_totals = sum_by_tier(
        routed_df, n_visits=count, n_agreeing=when(prior_count > 0, count)
    )
    return tier_totals.withColumn("agreement", try_divide("n_agreeing", "n_visits"))


def find_routing_changes(
    old_entries: DataFrame, new_entries: DataFrame, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Return the texts whose tier or lookup label differs between two sets of entries."""

    def select_with_prefix(entries: DataFrame, prefix: str) -> DataFrame:
        routes = entries.select(roles.text, "tier", "lookup_label", "n_rows")
        return routes.toDF(
            roles.text, f"{prefix}_tier", f"{prefix}_label", f"{prefix}_rows"
        )

    return (
        select_with_prefix(old_entries, "old")
        .join(select_with_prefix(new_entries, "new"), roles.text, "full")
        .fillna(
            {
                "old_tier": GENERAL_TIER,
                "old_rows": 0,
                "new_tier": GENERAL_TIER,
                "new_rows": 0,
            }
        )
        .filter("old_tier != new_tier OR old_label IS DISTINCT FROM new_label")
    )

"""Data profiling for labelled tables: shape, class balance, missing values, examples and histograms."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from tierwise.functions.columns import quoted, sum_or_zero
from tierwise.functions.numbers import finite, measured, missing_to_null
from tierwise.functions.text import contains_pattern
from tierwise.operators.labels import filter_valid_labels
from tierwise.operators.ordering import get_top_n_rows
from tierwise.roles import FEATURE_ROLES, VISIT_ROLES, Roles
from tierwise.session import create_small_dataframe


def get_table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    shapes = [
        df.agg(lit(name), F.count("*"), lit(len(df.columns)))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, shapes).toDF("table_name", "n_rows", "n_columns")


def preview(df: DataFrame, count: int = 3, roles: Roles = VISIT_ROLES) -> DataFrame:
    """Return the first ``count`` rows, ordered by ID."""
    return df.orderBy(roles.id).limit(count)


def compute_class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return each non-null class's row count and share, flagging the majority class (lowest label on ties)."""
    counts_df = (
        df.filter(isnotnull(label_col))
        .groupBy(label_col)
        .agg(F.count("*").alias("n_rows"))
    )
    # Unvalidated labels can have high cardinality, so avoid a single-partition window.
    majority_label = min_by(label_col, struct(-col("n_rows"), label_col))
    overall = counts_df.agg(
        struct(F.sum("n_rows").alias("total"), majority_label.alias("largest"))
    ).scalar()
    return counts_df.withColumn("overall", overall).select(
        label_col,
        "n_rows",
        (col("n_rows") / col("overall.total")).alias("share"),
        (col(label_col) == col("overall.largest")).alias("is_largest"),
    )


def compute_missing_rates(df: DataFrame) -> DataFrame:
    """Return the count and rate of null or NaN values per column, ranked by descending missing count.

    A single scan aggregates the table to one row per column, and only those rows are ranked.
    """
    count_exprs = [
        F.count(missing_to_null(field)).alias(field.name) for field in df.schema
    ]
    n_missing = col("_n_rows") - col("n_present")
    return (
        df.agg(F.count("*").alias("_n_rows"), *count_exprs)
        .unpivot("_n_rows", None, "column_name", "n_present")
        .select(
            "column_name",
            row_number()
            .over(Window.orderBy("n_present", "column_name"))
            .alias("missing_rank"),
            n_missing.alias("n_missing"),
            try_divide(n_missing, "_n_rows").alias("missing_rate"),
        )
    )


def get_top_missing_columns(df: DataFrame, count: int = 15) -> DataFrame:
    """Return the ``count`` columns with the most missing values, breaking ties by name."""
    return compute_missing_rates(df).filter(col("missing_rank") <= count)


def _count_values(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Return ``count`` and ``is_missing`` per column and distinct value. ``fields`` must share a data type."""
    long_df = df.unpivot(
        [], [quoted(field.name) for field in fields], "column_name", "value"
    )
    counts_df = long_df.groupBy(
        "column_name", missing_to_null(long_df.schema["value"]).alias("value")
    ).count()
    return counts_df.select("column_name", "count", isnull("value").alias("is_missing"))


def describe_columns(df: DataFrame, roles: Roles = VISIT_ROLES) -> DataFrame:
    """Return each column's role and its exact missing and distinct counts.

    Columns with the same data type share one scan, which is pruned to those columns.
    """
    fields_by_type = {}
    for field in df.schema:
        fields_by_type.setdefault(field.dataType, []).append(field)
    is_missing = col("is_missing")
    counts_df = (
        reduce(
            DataFrame.union,
            [_count_values(df, fields) for fields in fields_by_type.values()],
        )
        .groupBy("column_name")
        .agg(
            F.sum(when(is_missing, col("count"))).alias("n_missing"),
            count_if(~is_missing).alias("n_distinct"),
        )
    )
    metadata_df = create_small_dataframe(
        df.sparkSession,
        [
            (field.name, roles.role_of(field), roles.role_of(field) in FEATURE_ROLES)
            for field in df.schema
        ],
        "column_name string, column_role string, is_feature boolean",
    )
    return metadata_df.join(counts_df, "column_name", "left").fillna(0)


def get_class_examples(
    df: DataFrame, count: int = 3, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Return the first ``count`` non-null texts per class, ordered by ID."""
    texts_df = filter_valid_labels(df, roles).filter(isnotnull(roles.text))
    examples_df = get_top_n_rows(
        texts_df, count, [roles.id], [roles.label], "example_num"
    )
    return examples_df.select(roles.label, "example_num", roles.id, roles.text)


def filter_cohort(df: DataFrame, pattern: str, roles: Roles = VISIT_ROLES) -> DataFrame:
    """Return rows whose text contains a case-insensitive match for the regex ``pattern``."""
    return df.filter(contains_pattern(col(roles.text), pattern))


def cohort_profile(cohort_df: DataFrame, roles: Roles = VISIT_ROLES) -> DataFrame:
    """Return the row count, distinct text count and share of the cohort for each class."""
    return (
        cohort_df.groupBy(roles.label)
        .agg(F.count("*").alias("n_rows"), count_distinct(roles.text).alias("n_texts"))
        .withColumn("cohort_rows", F.sum("n_rows").over(Window.partitionBy()))
        .withColumn("share", col("n_rows") / col("cohort_rows"))
    )


def compute_class_histograms(
    df: DataFrame,
    columns: Sequence[str],
    labels: Sequence[int],
    n_bins: int = 15,
    roles: Roles = VISIT_ROLES,
) -> DataFrame:
    """Compute an equal-width histogram of each column for each class in ``labels``.

    Bins span the finite values of each class and column; a zero-width range is padded by 0.5 on both
    sides. The last bin includes the maximum, infinities fall in the outer bins, and empty bins are
    included. The first scan computes one range per class and column, and the second counts rows per bin.
    """
    keys = [roles.label, "column_name"]
    value = col("value")
    low = col("low")
    high = col("high")
    bin_num = col("bin_num")
    values_df = (
        df.filter(col(roles.label).isin(*labels))
        .unpivot(
            roles.label, [quoted(name) for name in columns], "column_name", "value"
        )
        .withColumn("value", measured(value))
        .filter(value.isNotNull())
    )
    min_value = F.min(finite(value))
    max_value = F.max(finite(value))
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    ranges_df = values_df.groupBy(*keys).agg(
        (min_value - padding).alias("low"), (max_value + padding).alias("high")
    )

    assigned_bin = (
        when(value == -math.inf, 1)
        .when(value == math.inf, n_bins)
        .otherwise(
            least(
                lit(n_bins), 1 + floor(try_divide(n_bins * (value - low), high - low))
            )
        )
    )
    counts_df = (
        values_df.join(broadcast(ranges_df), keys)
        .groupBy(*keys, low, high, assigned_bin.alias("own_bin"))
        .count()
    )
    return (
        counts_df.withColumn("bin_num", explode(sequence(lit(1), lit(n_bins))))
        .groupBy(
            *keys,
            bin_num,
            (low + (bin_num - 1) * (high - low) / n_bins).alias("bin_low"),
            (low + bin_num * (high - low) / n_bins).alias("bin_high"),
        )
        .agg(sum_or_zero(when(col("own_bin") == bin_num, col("count"))).alias("n_rows"))
    )

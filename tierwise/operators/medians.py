"""Exact medians in bounded memory.

Spark's ``median`` holds every distinct value of a column in one task, and MLlib's ``Imputer`` is
approximate. Here, the first scan builds a fine-grained histogram and finds the bucket containing
the median. For rounded measurements, that bucket has a single distinct value, which is the median.
Otherwise, a second scan ranks only the values in that bucket.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    log2,
    percentile_approx,
    rint,
    signum,
    when,
)

from tierwise.functions.columns import collection_literal, named, quoted
from tierwise.functions.numbers import measured
from tierwise.operators.ordering import running_total, with_window_columns
from tierwise.session import create_small_dataframe

# Buckets are 0.14% wide, and there are at most about two million regardless of the distribution.
_BUCKETS_PER_DOUBLING = 512
_EXPONENT_OFFSET = 1100
# The approximate median has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000

# Maps rows from their own group to the groups they contribute to. Applied only after aggregation or
# filtering has reduced the row count.
Regroup = Callable[[DataFrame], DataFrame]


class MedianStats(NamedTuple):
    """A column's non-missing count, missing count and median."""

    n_values: int = 0
    n_missing: int = 0
    value: float | None = None


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    unpivoted_df = df.unpivot(
        list(group_columns), [quoted(name) for name in columns], "column_name", "value"
    )
    return unpivoted_df.withColumn("value", measured(col("value")))


def _bucket(value: Column) -> Column:
    """Return a log-scale bucket id that is non-decreasing in ``value`` and shared by nearby values."""
    magnitude = rint((log2(F.abs(value)) + _EXPONENT_OFFSET) * _BUCKETS_PER_DOUBLING)
    return when(value == 0, 0.0).otherwise(signum(value) * magnitude)


def _find_median_ranges(
    values: DataFrame, keys: list[str], regroup: Regroup
) -> DataFrame:
    """Find each key's median bounds ``low`` and ``high``, and count the values below and inside that range."""
    n = col("n")
    key_window = Window.partitionBy(*keys)
    histogram = values.groupBy(*keys, _bucket(col("value")).alias("bucket")).agg(
        count("value").alias("n"),
        count("*").alias("n_rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    buckets = (
        regroup(histogram)
        .groupBy(*keys, "bucket")
        .agg(
            F.sum(n).alias("n"),
            F.sum("n_rows").alias("n_rows"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    running_count = F.sum(n).over(key_window.orderBy("bucket"))
    half_count = F.sum(n).over(key_window) / 2
    is_middle = col("is_middle")
    return (
        buckets.withColumns(
            {
                "n_below": running_count - n,
                "is_middle": half_count.between(running_count - n, running_count),
            }
        )
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_values"),
            F.sum(col("n_rows") - n).alias("n_missing"),
            F.min(when(is_middle, col("low"))).alias("low"),
            F.max(when(is_middle, col("high"))).alias("high"),
            F.min(when(is_middle, col("n_below"))).alias("n_below"),
            F.sum(when(is_middle, n)).alias("n_inside"),
        )
    )


def _find_middle_values(
    values: DataFrame,
    ranges: DataFrame,
    keys: list[str],
    max_range_rows: int,
    regroup: Regroup,
) -> DataFrame:
    """Return the two middle values per key in ``ranges`` as ``low`` and ``high``, which are equal for an odd count."""
    value = col("value")
    in_range = value.between(col("low"), col("high"))
    column_bounds = ranges.groupBy("column_name").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    counts = (
        regroup(
            values.join(broadcast(column_bounds), "column_name")
            .filter(in_range)
            .drop("low", "high")
        )
        .join(broadcast(ranges), keys)
        .filter(in_range)
        .groupBy(*keys, "n_values", "n_below", "value")
        .count()
    )
    ranked_df = with_window_columns(
        counts,
        {"reach": running_total("count")},
        ["value"],
        keys,
        max_group_rows=max_range_rows,
    )
    running_count = col("n_below") + col("reach")
    half_count = col("n_values") / 2
    return ranked_df.groupBy(*keys).agg(
        F.min(when(running_count >= half_count, value)).alias("low"),
        F.min(when(running_count > half_count, value)).alias("high"),
    )


def compute_grouped_medians(
    df: DataFrame,
    columns: Sequence[str],
    group_columns: Sequence[str],
    regroup: Regroup = lambda df: df,
) -> dict[tuple, MedianStats]:
    """Compute each column's median per group in at most two scans, keyed by ``(column, *group)``.

    Intended for a small number of groups. Null and NaN are ignored, and an even count gives the mean
    of the two middle values.
    """
    if not columns:
        return {}
    keys = ["column_name", *group_columns]
    ranges_df = _find_median_ranges(
        _unpivot_values(df, columns, group_columns), keys, regroup
    )
    ranges = {row[: len(keys)]: row for row in ranges_df.collect()}
    middle_values = dict(ranges)
    if unresolved := [row for row in ranges.values() if row.low != row.high]:
        values = _unpivot_values(
            df, sorted({row.column_name for row in unresolved}), group_columns
        )
        unresolved_df = create_small_dataframe(
            df.sparkSession, unresolved, ranges_df.schema
        )
        resolved_df = _find_middle_values(
            values,
            unresolved_df,
            keys,
            max(row.n_inside for row in unresolved),
            regroup,
        )
        middle_values |= {row[: len(keys)]: row for row in resolved_df.collect()}
    return {
        key: MedianStats(
            ranges[key].n_values, ranges[key].n_missing, _midpoint(row.low, row.high)
        )
        for key, row in middle_values.items()
    }


def _midpoint(low: float | None, high: float | None) -> float | None:
    return low if low == high else low / 2 + high / 2


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, MedianStats]:
    """Compute the exact median of each column over all rows."""
    medians = compute_grouped_medians(df, columns, ())
    return {name: medians.get((name,), MedianStats()) for name in columns}


def compute_out_of_fold_medians(
    folds_df: DataFrame, columns: Sequence[str], n_folds: int
) -> dict[int, dict]:
    """For each fold, compute every column's median over the rows in the other folds."""
    folds = list(range(1, n_folds + 1))
    other_folds = explode(array_remove(lit(folds), col("fold")))
    medians = compute_grouped_medians(
        folds_df, columns, ["fold"], lambda df: df.withColumn("fold", other_folds)
    )
    return {
        fold: {name: medians.get((name, fold), MedianStats()).value for name in columns}
        for fold in folds
    }


def impute_by_fold(folds_df: DataFrame, medians: dict[int, dict]) -> DataFrame:
    """Impute missing values with the median from :func:`compute_out_of_fold_medians` for each row's ``fold``."""

    def impute_column(name: str) -> Column:
        median_array = collection_literal(
            [fold_medians[name] for fold_medians in medians.values()], "array<double>"
        )
        return coalesce(measured(named(name)), get(median_array, col("fold") - 1))

    return folds_df.withColumns({name: impute_column(name) for name in medians[1]})


def build_median_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, with its non-missing count, missing count and exact median."""
    return create_small_dataframe(
        df.sparkSession,
        [(name, *stats) for name, stats in compute_exact_medians(df, columns).items()],
        "column_name string, n_values bigint, n_missing bigint, median_value double",
    )


def build_approximate_median_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, with a single-scan approximate median whose rank error is at most 0.025%."""
    values = _unpivot_values(df, columns)
    placeholder_df = create_small_dataframe(
        df.sparkSession, [(name, None) for name in columns], values.schema
    )
    return (
        values.union(placeholder_df)
        .groupBy("column_name")
        .agg(
            count("value").alias("n_values"),
            percentile_approx("value", 0.5, SKETCH_ACCURACY).alias("approx_median"),
        )
    )

"""Estimates from fixed-size sketches, used to size the lookup table and vocabulary before building them."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tierwise.functions.columns import sum_or_zero
from tierwise.operators.terms import explode_terms

# 2 ** 14 registers give a relative standard error of 0.8%.
_HLL_PRECISION = 14
# A frequent-items sketch with m counters has an error bound of 3.5 / m of total occurrences.
_ERROR_PER_COUNTER = 3.5
_N_MERGE_TASKS = 256


def approximate_distinct_texts(
    df: DataFrame, text_col: str, group_col: str
) -> DataFrame:
    """Return non-null and approximate distinct text counts, per group and overall (``is_total``)."""
    # Hash the text first, because the HLL sketch ignores empty strings.
    text_hash = when(isnotnull(text_col), xxhash64(text_col))
    groups_df = df.groupBy(group_col).agg(
        count(text_col).alias("n_rows"),
        hll_sketch_agg(text_hash, _HLL_PRECISION).alias("sketch"),
    )
    total_df = groups_df.agg(
        sum_or_zero("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch")
    )
    return (
        groups_df.withColumn("is_total", lit(False))
        .unionByName(
            total_df.withColumn("is_total", lit(True)), allowMissingColumns=True
        )
        .select(
            "is_total",
            group_col,
            "n_rows",
            hll_sketch_estimate("sketch").alias("approx_texts"),
        )
    )


def approximate_frequent_terms(
    df: DataFrame, text_col: str, min_share: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Find all terms with at least ``min_share`` of total occurrences, in one scan that shuffles only sketches.

    Counts are never underestimated, and are overestimated by at most ``max_error`` of total occurrences,
    so terms within that margin below the threshold may be false positives. Each task builds a sketch, and
    the sketches are merged in two stages so that no single task has to read all of them.
    """
    n_counters = lit(math.ceil(_ERROR_PER_COUNTER / max_error))
    max_candidates = lit(math.ceil(1 / (min_share - max_error)))

    def call_top_k(step: str, column: str, size: Column) -> Column:
        return call_function(f"approx_top_k_{step}", col(column), size)

    return (
        explode_terms(df, text_col)
        .withColumn("merger", spark_partition_id() % _N_MERGE_TASKS)
        .groupBy("merger")
        .agg(
            count("*").alias("n"),
            call_top_k("accumulate", "term", n_counters).alias("sketch"),
        )
        .groupBy(lit(True))
        .agg(
            F.sum("n").alias("total_occurrences"),
            call_top_k("combine", "sketch", n_counters).alias("sketch"),
        )
        .select(
            "total_occurrences",
            inline(call_top_k("estimate", "sketch", max_candidates)),
        )
        .filter(col("count") / col("total_occurrences") >= min_share)
        .select(
            col("item").alias("term"),
            "total_occurrences",
            col("count").alias("approx_occurrences"),
        )
    )

"""Univariate predictive power of each column, measured by out-of-fold accuracy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    lit,
    posexplode,
    try_divide,
    when,
)

from tierwise.functions.columns import collection_literal, named, sum_or_zero
from tierwise.functions.numbers import measured
from tierwise.operators.folds import N_FOLDS
from tierwise.roles import VISIT_ROLES, Roles


def _to_canonical_string(name: str, data_type: str) -> Column:
    """Cast a column to string so that equal values give equal strings. Adding 0.0 normalizes negative zero."""
    return (
        measured(named(name)) + 0.0 if data_type in ("float", "double") else named(name)
    ).cast("string")


def compute_column_signal(
    folds_df: DataFrame,
    columns: Sequence[str],
    n_folds: int = N_FOLDS,
    roles: Roles = VISIT_ROLES,
) -> DataFrame:
    """Compute each column's out-of-fold accuracy as the sole predictor. Expects a materialized input.

    The prediction is the majority label of other folds' rows with the same value (lowest label on ties).
    Unseen values, counted in ``n_unseen``, fall back to those folds' overall majority label. Null and NaN
    are treated as one value. Each value is pre-aggregated before the shuffle into a single row of counts
    by fold and label, and all folds are scored from that row.
    """
    folds = range(1, n_folds + 1)
    labels = sorted(roles.labels)
    dtypes = dict(folds_df.dtypes)
    class_counts = {
        (fold, label): count
        for fold, label, count in folds_df.groupBy("fold", roles.label)
        .count()
        .collect()
    }

    def get_fallback_label(fold: int) -> int | None:
        totals = [
            sum(class_counts.get((other, label), 0) for other in folds if other != fold)
            for label in labels
        ]
        return labels[totals.index(max(totals))] if any(totals) else None

    def get_count(fold: int, label: int | None) -> Column:
        return (
            col(f"n_{fold}_{label}")
            if (fold, label) in class_counts
            else lit(0).cast("bigint")
        )

    n_correct = n_unseen = lit(0)
    for fold in folds:
        holdout_counts = [get_count(fold, label) for label in labels]
        train_counts = array(
            *(
                sum(get_count(other, label) for other in folds if other != fold)
                for label in labels
            )
        )
        is_seen = array_max(train_counts) > 0
        majority_pos = array_position(train_counts, array_max(train_counts)).cast("int")
        n_correct += when(
            is_seen, element_at(array(*holdout_counts), majority_pos)
        ).otherwise(get_count(fold, get_fallback_label(fold)))
        n_unseen += when(is_seen, 0).otherwise(sum(holdout_counts))

    values = array(*(_to_canonical_string(name, dtypes[name]) for name in columns))
    count_exprs = [
        count_if((col("fold") == fold) & (col(roles.label) == label)).alias(
            f"n_{fold}_{label}"
        )
        for fold, label in class_counts
    ]
    column_indices_df = folds_df.sparkSession.range(
        0, len(columns), numPartitions=1
    ).toDF("place")
    n_baseline_correct = sum(
        class_counts.get((fold, get_fallback_label(fold)), 0) for fold in folds
    )
    return (
        folds_df.select("fold", roles.label, posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .agg(F.count("*").alias("n_rows"), *count_exprs)
        .select(
            "place", "n_rows", n_correct.alias("n_correct"), n_unseen.alias("n_unseen")
        )
        .unionByName(column_indices_df, allowMissingColumns=True)
        .groupBy(
            collection_literal(list(columns), "array<string>")[col("place")].alias(
                "column_name"
            )
        )
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("n_rows", "n_correct", "n_unseen")
            )
        )
        .withColumn("accuracy", try_divide("n_correct", "n_rows"))
        .withColumn("baseline_accuracy", try_divide(lit(n_baseline_correct), "n_rows"))
    )

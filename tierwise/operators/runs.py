"""Analytics over logged model runs.

Runs are partitioned by ``group_by`` and ordered by ``logged_at``, then ``run_id``. Pass an empty
``group_by`` if the log holds a single experiment. An experiment does not need to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    forall,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tierwise.functions.columns import sum_or_zero
from tierwise.functions.numbers import finite, array_stddev_pop, array_mean, measured
from tierwise.operators import ordering

# Run type of a cross-validation record, and its status while awaiting a keep/revert decision.
CV_RUN_TYPE = "cv_run"
PENDING_STATUS = "pending_keep_or_revert"

EXPERIMENT_KEYS = ("experiment_id",)
_ORDER_COLUMNS = ("logged_at", "run_id")
_AUDIT_TOLERANCE = 0.000001
_DISPLAY_FORMATS = {
    "n_runs": "%,d",
    "best_score": "%.4f",
    "latest_score": "%.4f",
    "latest_delta": "%+.4f",
}


def filter_cv_runs(records_df: DataFrame) -> DataFrame:
    """Return the cross-validation records, with NaN scores converted to null."""
    score_exprs = {name: measured(col(name)) for name in ("cv_score", "cv_std")}
    return records_df.filter(col("run_type") == CV_RUN_TYPE).withColumns(score_exprs)


def history(runs: DataFrame, group_by: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Return each run with its ``run_num``, score delta from the previous run and best-score flag."""
    detail_cols = ("logged_at", "cv_score", "cv_std", "run_status")
    score = col("cv_score")
    window_funcs = {
        "run_num": ordering.row_number(),
        "score_before": ordering.lag("cv_score"),
        "best_score": ordering.group_max("cv_score"),
    }
    return ordering.with_window_columns(
        runs.select("run_id", *group_by, *detail_cols),
        window_funcs,
        _ORDER_COLUMNS,
        group_by,
    ).select(
        "run_id",
        *group_by,
        "run_num",
        *detail_cols,
        (score - col("score_before")).alias("score_delta"),
        coalesce(score == col("best_score"), lit(False)).alias("is_best"),
    )


def decision(score: Column, previous_best: Column) -> Column:
    """Return ``keep`` if the score exceeds all previous scores, otherwise ``revert`` (including ties)."""
    return when(
        score.isNotNull() & (previous_best.isNull() | (score > previous_best)), "keep"
    ).otherwise("revert")


def resolve_pending_runs(
    runs: DataFrame, group_by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Mark each pending run as keep or revert by comparing it with the best earlier run of any status."""
    scores_df = runs.select(
        *group_by,
        *_ORDER_COLUMNS,
        "cv_score",
        (col("run_status") == PENDING_STATUS).alias("is_pending"),
    )
    score = col("cv_score")
    previous_best = col("best_before")
    return (
        ordering.with_window_columns(
            scores_df,
            {"best_before": ordering.preceding_max("cv_score")},
            _ORDER_COLUMNS,
            group_by,
        )
        .filter("is_pending")
        .select("run_id", *group_by, score, previous_best)
        .withColumns(
            {"gain": score - previous_best, "decision": decision(score, previous_best)}
        )
    )


def to_partial_aggregates(
    runs: DataFrame, group_by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Convert each run to a single-run partial aggregate.

    A partial aggregate holds all the state the summary metrics need: run count, best score and last two runs.
    Partial aggregates can be merged in any order, so batch and streaming queries share one definition.
    """
    return runs.select(
        *group_by,
        lit(1).cast("bigint").alias("n_runs"),
        col("cv_score").alias("best_score"),
        array(struct(*_ORDER_COLUMNS, "cv_score")).alias("last_runs"),
    )


def merge_partial_aggregates(
    partials_df: DataFrame, group_by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Merge partial aggregates per group, summing all ``n_*`` columns and sorting ``last_runs`` newest first."""
    agg_exprs = [
        sum_or_zero(name).alias(name)
        for name in partials_df.columns
        if name.startswith("n_")
    ]
    agg_exprs.append(F.max("best_score").alias("best_score"))
    candidates_df = partials_df.select(*group_by, inline("last_runs"))
    latest_two_df = ordering.get_top_n_rows(
        candidates_df, 2, [desc(name) for name in _ORDER_COLUMNS], group_by, "age"
    )
    run_structs_df = latest_two_df.select(
        *group_by, struct(*_ORDER_COLUMNS, "cv_score").alias("run")
    )
    return (
        partials_df.unionByName(run_structs_df, allowMissingColumns=True)
        .groupBy(*group_by)
        .agg(*agg_exprs, sort_array(collect_list("run"), asc=False).alias("last_runs"))
    )


def headline(aggregates_df: DataFrame) -> DataFrame:
    """Replace ``last_runs`` in merged aggregates with the latest run's ID, timestamp, score and score delta."""
    latest = get("last_runs", 0)
    previous = get("last_runs", 1)
    metrics = {
        "latest_run_id": latest["run_id"],
        "latest_at": latest["logged_at"],
        "latest_score": latest["cv_score"],
        "latest_delta": latest["cv_score"] - previous["cv_score"],
    }
    return aggregates_df.withColumns(metrics).drop("last_runs")


def summary(runs: DataFrame, group_by: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Return summary metrics for each experiment with at least one run."""
    return headline(
        merge_partial_aggregates(to_partial_aggregates(runs, group_by), group_by)
    ).filter(col("n_runs") > 0)


def with_display_labels(metrics_df: DataFrame) -> DataFrame:
    """Add display strings for the summary metrics: four decimals, a signed delta and thousands separators."""
    return metrics_df.withColumns(
        {
            f"{name}_label": when(isnotnull(name), format_string(pattern, name))
            for name, pattern in _DISPLAY_FORMATS.items()
        }
    )


def latest_folds(
    runs: DataFrame, group_by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Return one row per fold of the latest run, with no fallback to earlier runs if it has no fold scores."""
    fold = col("place") + 1
    label = format_string("Fold %d", fold)
    return (
        ordering.get_latest_rows(runs, group_by, _ORDER_COLUMNS)
        .select(
            *group_by, "run_id", posexplode("fold_scores").alias("place", "fold_score")
        )
        .select(
            *group_by,
            fold.alias("fold"),
            "run_id",
            label.alias("fold_label"),
            "fold_score",
        )
    )


def find_inconsistent_runs(
    runs: DataFrame, group_by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Return runs with complete fold scores that do not match the logged mean or standard deviation."""
    scores = col("fold_scores")

    def is_mismatch(logged_col: str, recomputed_col: str) -> Column:
        return isnull(logged_col) | (
            F.abs(col(logged_col) - col(recomputed_col)) > _AUDIT_TOLERANCE
        )

    return (
        runs.filter(
            (array_size(scores) > 0)
            & forall(scores, lambda score: finite(score).isNotNull())
        )
        .withColumn("fold_mean", array_mean(scores))
        .withColumn("fold_std", array_stddev_pop(scores, col("fold_mean")))
        .select(
            "run_id",
            *group_by,
            size(scores).alias("n_folds"),
            "fold_mean",
            "fold_std",
            is_mismatch("cv_score", "fold_mean").alias("score_differs"),
            is_mismatch("cv_std", "fold_std").alias("std_differs"),
        )
        .filter("score_differs OR std_differs")
    )

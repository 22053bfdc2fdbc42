"""Queries over stored experiment run records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tierwise.operators import ordering, runs
from tierwise.sources.run_log import to_json_lines
from tierwise.sources.tables import TableReader


def _load_cv_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.filter_cv_runs(TableReader(spark, data_dir).experiment_runs)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each experiment's runs chronologically, compute score deltas and flag the best run."""
    return runs.history(_load_cv_runs(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best score, latest score, latest score delta and run count."""
    return runs.summary(_load_cv_runs(spark, data_dir)).drop("latest_at")


def run_summary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each experiment's summary metrics as display strings."""
    summary_df = runs.with_display_labels(runs.summary(_load_cv_runs(spark, data_dir)))
    return summary_df.select("experiment_id", summary_df.colRegex("`.*_label`"))


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank experiments by their best score, with null scores last."""
    best_scores = (
        _load_cv_runs(spark, data_dir)
        .groupBy("experiment_id")
        .agg(F.max("cv_score").alias("best_score"))
    )
    return ordering.with_window_columns(
        best_scores,
        {"place": ordering.row_number()},
        [desc("best_score"), "experiment_id"],
    )


def latest_fold_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fold scores of each experiment's latest run."""
    return runs.latest_folds(_load_cv_runs(spark, data_dir))


def run_keep_or_revert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pending run: keep it if it beat the experiment's best score so far."""
    return runs.resolve_pending_runs(_load_cv_runs(spark, data_dir))


def run_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose logged mean or standard deviation is inconsistent with their fold scores."""
    return runs.find_inconsistent_runs(_load_cv_runs(spark, data_dir))


def run_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored run record as a JSON line in the run log format."""
    return to_json_lines(TableReader(spark, data_dir).experiment_runs, ["run_id"])

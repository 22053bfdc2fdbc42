"""Build the experiment tracking dashboard tables from the raw run log."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import runs
from tierwise.session import create_scratch_dir, run_concurrently
from tierwise.sources import files, run_log
from tierwise.sources.tables import write_table


def build_dashboard(
    spark: SparkSession, log_path: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``runs``, ``headline`` and ``latest_folds`` tables, and return the numbered run history.

    Only cross-validation records count as runs, unless no record has a type, in which case all of them do.
    A missing log, or a log with no runs, produces empty tables.
    """
    output_dir = output_dir or create_scratch_dir(spark, "dashboard")
    parsed = run_log.parse_log(run_log.read_log_lines(spark, log_path))
    records = parsed.quarantine(
        files.join(output_dir, "quarantine", "run_log")
    ).withColumnRenamed("line_id", "run_id")
    runs_df = (
        records
        if records.filter("has_type").isEmpty()
        else runs.filter_cv_runs(records)
    )
    history_df, *_ = run_concurrently(
        spark,
        lambda: write_table(
            runs.history(runs_df, ()).withColumnRenamed("run_id", "line_id"),
            output_dir,
            "runs",
        ),
        lambda: write_table(
            runs.with_display_labels(runs.summary(runs_df, ())), output_dir, "headline"
        ),
        lambda: write_table(runs.latest_folds(runs_df, ()), output_dir, "latest_folds"),
    )
    return history_df

"""Streaming jobs that update experiment summary metrics as run records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tierwise.operators import runs
from tierwise.operators.joins import filter_by_incoming_keys
from tierwise.session import materialized, create_small_dataframe
from tierwise.sources import files, lines, schemas
from tierwise.sources.run_log import parse_log
from tierwise.sources.versioned import AppendOnlyTable, VersionedTable
from tierwise.streaming.runner import StreamSchedule

_RUN_AGGREGATE_SCHEMA = (
    "n_runs bigint, best_score double, "
    "last_runs array<struct<logged_at timestamp_ntz, run_id bigint, cv_score double>>"
)
_LOG_AGGREGATE_SCHEMA = f"n_records bigint, n_rejected bigint, {_RUN_AGGREGATE_SCHEMA}"
# Text lines are numbered per batch, so each batch gets its own range of line IDs.
_LINE_IDS_PER_BATCH = 10**12


def track_experiments(
    spark: SparkSession,
    runs_dir: str,
    output_dir: str,
    schedule: StreamSchedule = StreamSchedule(),
) -> DataFrame:
    """Update each experiment's summary metrics from run records, which may arrive out of order.

    Each batch reads and upserts aggregates only for the experiments it contains.
    """
    summary_table = VersionedTable(
        spark,
        files.join(output_dir, "summary"),
        f"experiment_id bigint, {_RUN_AGGREGATE_SCHEMA}",
        runs.EXPERIMENT_KEYS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(runs.merge_partial_aggregates(batch_df)) as incoming_df:
            existing_df = filter_by_incoming_keys(
                summary_table.read(before=batch_id), incoming_df, *runs.EXPERIMENT_KEYS
            )
            summary_table.upsert(
                batch_id,
                runs.merge_partial_aggregates(existing_df.unionByName(incoming_df)),
            )

    runs_stream = schedule.arrivals(spark, runs_dir, schemas.EXPERIMENT_RUNS_SCHEMA)
    schedule.run(
        runs.to_partial_aggregates(runs.filter_cv_runs(runs_stream)),
        process_batch,
        output_dir,
    )
    return runs.headline(summary_table.read()).drop("latest_at")


def _lines_to_partial_aggregates(parsed: lines.ParsedLines) -> DataFrame:
    line_counts_df = parsed.frame.select(
        isnull("reason").cast("bigint").alias("n_records"),
        isnotnull("reason").cast("bigint").alias("n_rejected"),
    )
    cv_runs_df = runs.filter_cv_runs(
        parsed.accepted.withColumnRenamed("line_id", "run_id")
    )
    return line_counts_df.unionByName(
        runs.to_partial_aggregates(cv_runs_df, group_by=()), allowMissingColumns=True
    )


def track_run_log(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    schedule: StreamSchedule = StreamSchedule(),
) -> DataFrame:
    """Stream a raw run log and maintain a single row of summary metrics.

    ``log_path`` is a directory of JSON Lines files or, if it ends in ``.parquet``, a table of numbered lines.
    Invalid lines are written to ``quarantine`` and do not fail the stream.
    """
    summary_table = VersionedTable(
        spark, files.join(output_dir, "figures"), _LOG_AGGREGATE_SCHEMA, keys=[]
    )
    quarantine_table = AppendOnlyTable(
        spark, files.join(output_dir, "quarantine"), schemas.REJECTED_LINES_SCHEMA
    )
    has_line_ids = lines.is_line_table(log_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not has_line_ids:
            batch_df = lines.assign_line_ids(
                batch_df, first_id=batch_id * _LINE_IDS_PER_BATCH + 1
            )
        with materialized(parse_log(batch_df).frame) as parsed_df:
            parsed = lines.ParsedLines(parsed_df)
            quarantine_table.append(batch_id, parsed.rejected)
            partial_aggregates_df = summary_table.read(before=batch_id).unionByName(
                _lines_to_partial_aggregates(parsed)
            )
            summary_table.replace(
                batch_id,
                runs.merge_partial_aggregates(partial_aggregates_df, group_by=()),
            )

    if has_line_ids:
        stream = schedule.arrivals(spark, log_path, schemas.LINES_SCHEMA)
    else:
        stream = lines.with_file_split(schedule.arriving_text(spark, log_path))
    schedule.run(stream, process_batch, output_dir)
    summary_df = (
        summary_table.read()
        if summary_table.next_version()
        else create_small_dataframe(spark, [(0, 0, 0, None, [])], _LOG_AGGREGATE_SCHEMA)
    )
    return runs.headline(summary_df).drop("latest_run_id")

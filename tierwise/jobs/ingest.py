"""Ingest raw deliveries and logs into typed tables. Malformed lines are written to ``quarantine``.

Each load overwrites its own outputs, so reruns do not create duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierwise.session import create_scratch_dir
from tierwise.sources import files, run_log, schemas
from tierwise.sources.csv import parse_delivery
from tierwise.sources.lines import ParsedLines
from tierwise.sources.tables import TableReader, write_table

# Start dates of the incremental batches in which stored records are appended to a run log.
INCREMENTAL_LOAD_STARTS = ("2025-07-01",)


def _ingest(
    spark: SparkSession, parsed: ParsedLines, output_dir: str | None, table_name: str
) -> DataFrame:
    output_dir = output_dir or create_scratch_dir(spark, "ingest")
    return write_table(
        parsed.quarantine(files.join(output_dir, "quarantine", table_name)),
        output_dir,
        table_name,
    )


def ingest_visits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a CSV delivery of labelled visits. Duplicate ids and invalid labels are left to the merge step."""
    lines = TableReader(spark, input_dir).visit_csv_lines
    return _ingest(
        spark,
        parse_delivery(lines, schemas.LABELLED_VISITS_SCHEMA),
        output_dir,
        "delivered_visits",
    )


def ingest_complaints(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a CSV delivery of complaints, preserving quotes, commas, whitespace and Unicode."""
    lines = TableReader(spark, input_dir).complaint_csv_lines
    return _ingest(
        spark,
        parse_delivery(lines, schemas.COMPLAINTS_SCHEMA),
        output_dir,
        "delivered_complaints",
    )


def ingest_run_log(
    spark: SparkSession, log_path: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw experiment log. A missing log produces an empty table."""
    records = run_log.parse_log(run_log.read_log_lines(spark, log_path)).frame.drop(
        "has_type"
    )
    return _ingest(spark, ParsedLines(records), output_dir, "run_records")


def write_run_log(
    spark: SparkSession,
    input_dir: str,
    log_dir: str | None = None,
    instalment_starts: Sequence[str] = INCREMENTAL_LOAD_STARTS,
) -> DataFrame:
    """Append the stored experiment records to a log, one batch per period, and return the full log.

    Records already in the log are skipped, so an interrupted run is safe to retry.
    """
    records = TableReader(spark, input_dir).experiment_runs
    log_dir = log_dir or files.join(create_scratch_dir(spark, "run-log"), "log")
    id_col_types = {"run_id": "bigint", "experiment_id": "bigint"}
    records = records.join(
        run_log.read_log_strict(spark, log_dir, id_col_types), "run_id", "left_anti"
    )
    for start_date in instalment_starts:
        is_before_start = col("logged_at") < lit(start_date).cast("timestamp_ntz")
        run_log.append_records(
            records.filter(is_before_start), log_dir, list(id_col_types)
        )
        records = records.filter(~is_before_start)
    run_log.append_records(records, log_dir, list(id_col_types))
    column_renames = {
        "timestamp": "timestamp_text",
        "type": "run_type",
        "status": "run_status",
    }
    return run_log.read_log_strict(spark, log_dir, id_col_types).withColumnsRenamed(
        column_renames
    )

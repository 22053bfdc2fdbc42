"""Read and write the experiment log, an append-only JSON Lines log with one record per run.

The log is a directory because object stores cannot append to a file. Reading a single file is also supported.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    stddev_pop,
    struct,
    to_json,
    transform,
    when,
)

from tierwise.functions import json_fields
from tierwise.functions.columns import with_pushdown_barrier
from tierwise.functions.numbers import finite
from tierwise.functions.times import format_time, parse_time
from tierwise.operators.runs import CV_RUN_TYPE, PENDING_STATUS
from tierwise.session import create_small_dataframe
from tierwise.sources import files
from tierwise.sources.lines import ParsedLines, is_line_table, read_lines

# JSON field types of a log record, and the number of decimal places for logged scores.
RECORD_FIELD_TYPES = {
    "timestamp": "string",
    "cv_score": "double",
    "cv_std": "double",
    "fold_scores": "array<double>",
    "type": "string",
    "status": "string",
}
SCORE_DECIMALS = 6


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the log as numbered lines, returning an empty DataFrame if it is missing.

    ``path`` can be a JSON Lines file, a directory of them, or an input directory with a ``run_log_lines`` table.
    """
    if not is_line_table(path) and files.glob_exists(
        spark, files.join(path, "*.parquet")
    ):
        path = files.join(path, "run_log_lines.parquet")
    return read_lines(spark, path, missing_ok=True)


def parse_log(lines_df: DataFrame) -> ParsedLines:
    """Parse non-blank log lines into typed columns, with ``has_type`` flagging lines that have a ``type`` key.

    A valid record is a single JSON object with a valid ``timestamp``; all other lines are rejected.
    A value of the wrong type only nulls its own column.
    """
    line, record = col("line_text"), col("record")
    parsed_columns = {
        "logged_at": parse_time(json_fields.as_string(record["timestamp"])),
        "cv_score": json_fields.as_number(record["cv_score"]),
        "cv_std": json_fields.as_number(record["cv_std"]),
        "fold_scores": json_fields.as_number_list(record["fold_scores"]),
        "run_type": json_fields.as_string(record["type"]),
        "run_status": json_fields.as_string(record["status"]),
        "has_type": record["type"].isNotNull(),
    }
    rejection_reason = when(record.isNull(), "not a JSON object").when(
        isnull("logged_at"), "bad timestamp"
    )
    return ParsedLines(
        lines_df.filter(line.rlike(r"\S"))
        .withColumn(
            "record",
            with_pushdown_barrier(json_fields.parse_object(line, RECORD_FIELD_TYPES)),
        )
        .withColumns(parsed_columns)
        .withColumn("reason", rejection_reason)
        .drop("record")
    )


def to_json_lines(records_df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Serialize records to JSON in ``line_text``. The ``extra`` columns come first and keep their names.

    JSON does not support NaN or infinity, so those become null, including inside arrays.
    """
    record = struct(
        *extra,
        format_time(col("logged_at")).alias("timestamp"),
        finite(col("cv_score")).alias("cv_score"),
        finite(col("cv_std")).alias("cv_std"),
        transform("fold_scores", finite).alias("fold_scores"),
        col("run_type").alias("type"),
        col("run_status").alias("status"),
    )
    return records_df.select(
        *extra, to_json(record, {"ignoreNullFields": "false"}).alias("line_text")
    )


def build_run_record(
    scores_df: DataFrame, logged_at: datetime | None = None
) -> DataFrame:
    """Build a pending cross-validation record from ``fold`` and ``accuracy``, timestamped in local time."""
    sorted_folds = sort_array(
        collect_list(struct("fold", bround("accuracy", SCORE_DECIMALS).alias("score")))
    )
    return scores_df.agg(
        lit((logged_at or datetime.now()).isoformat(timespec="seconds"))
        .cast("timestamp_ntz")
        .alias("logged_at"),
        bround(avg("accuracy"), SCORE_DECIMALS).alias("cv_score"),
        bround(stddev_pop("accuracy"), SCORE_DECIMALS).alias("cv_std"),
        sorted_folds["score"].alias("fold_scores"),
        lit(CV_RUN_TYPE).alias("run_type"),
        lit(PENDING_STATUS).alias("run_status"),
    )


def require_log_folder(spark: SparkSession, log_dir: str) -> None:
    """Raise if ``log_dir`` is a file. Long-running jobs should call this up front to fail fast."""
    if files.is_file(spark, log_dir):
        raise NotADirectoryError(
            f"{log_dir} is a file. Put it in a folder of its own, and log to that folder."
        )


def append_records(
    records_df: DataFrame, log_dir: str, extra: Sequence[str] = ()
) -> None:
    """Append any number of records as new files, creating the log if it is missing."""
    require_log_folder(records_df.sparkSession, log_dir)
    to_json_lines(records_df, extra).select("line_text").write.mode("append").text(
        log_dir
    )


def log_run(
    record_df: DataFrame,
    log_dir: str,
    run_name: str | None = None,
    extra: Sequence[str] = (),
) -> None:
    """Atomically append a single record, unless ``run_name`` has already been logged."""
    spark = record_df.sparkSession
    require_log_folder(spark, log_dir)
    run_key = uuid.uuid5(uuid.NAMESPACE_OID, run_name) if run_name else uuid.uuid4()
    if not files.glob_exists(spark, files.join(log_dir, f"run-*-{run_key}.jsonl")):
        line = to_json_lines(record_df, extra).first().line_text
        files.write_text_atomically(
            spark,
            files.join(log_dir, f"run-{datetime.now():%Y%m%d%H%M%S%f}-{run_key}.jsonl"),
            line + "\n",
        )


def read_log_strict(
    spark: SparkSession, path: str, extra: dict[str, str] | None = None
) -> DataFrame:
    """Read a log written by this library, using its JSON keys as column names.

    A malformed line fails the read; a missing log returns an empty DataFrame.
    """
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in ((extra or {}) | RECORD_FIELD_TYPES).items()
    )
    if not files.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).json(path, mode="FAILFAST")

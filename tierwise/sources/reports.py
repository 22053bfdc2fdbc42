"""Write small, human-readable reports."""

import logging

from pyspark.sql import DataFrame, Row

from tierwise.functions.columns import named, quoted
from tierwise.functions.numbers import finite
from tierwise.sources import files

log = logging.getLogger(__name__)

MAX_REPORT_ROWS = 1_000


def write_report(df: DataFrame, output_dir: str, name: str) -> list[Row]:
    """Log a small DataFrame, save it as ``output_dir/reports/<name>.json``, and return its rows."""
    json_safe_df = df.withColumns(
        {
            column: finite(named(column))
            for column, dtype in df.dtypes
            if dtype == "double"
        }
    )
    rows = json_safe_df.orderBy(*map(quoted, df.columns)).take(MAX_REPORT_ROWS + 1)
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(f"{name} has too many rows for a report; write it as a table.")
    records = [row.asDict() for row in rows]
    files.write_json(
        df.sparkSession, files.join(output_dir, "reports", f"{name}.json"), records
    )
    lines = (
        ", ".join(f"{column}={value!r}" for column, value in record.items())
        for record in records
    )
    log.info("%s:\n  %s", name, "\n  ".join(lines))
    return rows

"""Read raw text as a table of numbered lines, and track which lines parsing accepts or rejects."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    when,
)

from tierwise.session import materialize, materialize_as_parquet, create_small_dataframe
from tierwise.sources import files, schemas


def read_lines(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read ``(line_id, file_name, line_text)`` from a ``.parquet`` line table, a text file or a directory."""
    if missing_ok and not files.exists(spark, path):
        return create_small_dataframe(spark, [], schemas.LINES_SCHEMA)
    if is_line_table(path):
        return spark.read.schema(schemas.LINES_SCHEMA).parquet(path)
    return assign_line_ids(with_file_split(spark.read.text(path)))


def is_line_table(path: str) -> bool:
    """Return whether ``path`` names a Parquet table of numbered lines rather than raw text files."""
    return str(path).rstrip("/").endswith(".parquet")


def with_file_split(text_df: DataFrame) -> DataFrame:
    """Add source file and file split metadata to rows from Spark's text source."""
    metadata_cols = [
        f"_metadata.{name}" for name in ("file_path", "file_name", "file_block_start")
    ]
    return text_df.select(*metadata_cols, col("value").alias("line_text"))


def assign_line_ids(df: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign sequential ids to lines from :func:`with_file_split`, ordered by file path and position in the file.

    Each split is read in order by one task, so only the splits have to be sorted, not the lines.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(df.withColumn("position", monotonically_increasing_id()))
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n_lines"), F.max("position").alias("last"))
        .select(
            *split_keys,
            (F.sum("n_lines").over(Window.orderBy(*split_keys)) - col("last")).alias(
                "shift"
            ),
        )
    )
    line_id = col("position") + col("shift") + (first_id - 1)
    return lines.join(offsets, split_keys).select(
        line_id.alias("line_id"), "file_name", "line_text"
    )


@dataclass(frozen=True)
class ParsedLines:
    """Parsed lines with their typed values and a rejection ``reason``, which is null for valid lines."""

    frame: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The ``line_id`` and typed values of the valid lines."""
        return self.frame.filter(isnull("reason")).drop(
            "file_name", "line_text", "reason"
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected lines, with their raw text and rejection reason."""
        return self.frame.filter(isnotnull("reason")).select(
            *schemas.REJECTED_LINES_SCHEMA.names
        )

    def select(self, *columns: str) -> "ParsedLines":
        """Select a subset of the typed columns, keeping the raw lines and rejection reasons."""
        return ParsedLines(
            self.frame.select(*schemas.REJECTED_LINES_SCHEMA.names, *columns)
        )

    def require(self, condition: Column, reason: str) -> "ParsedLines":
        """Also reject the lines for which ``condition`` is false or null."""
        rejection_reason = when(~condition.eqNullSafe(True), reason)
        return ParsedLines(
            self.frame.withColumn("reason", coalesce("reason", rejection_reason))
        )

    def quarantine(self, path: str) -> DataFrame:
        """Write the rejected lines to ``path`` and return the accepted ones, parsing only once."""
        pruned_df = self.frame.withColumn(
            "line_text", when(isnotnull("reason"), col("line_text"))
        )
        parsed = ParsedLines(materialize_as_parquet(pruned_df))
        parsed.rejected.write.mode("overwrite").parquet(path)
        return parsed.accepted

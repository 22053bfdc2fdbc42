"""Streaming jobs that update the lookup table and monitor its coverage of incoming complaints."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tierwise.operators import lookup, merge
from tierwise.operators.enrich import with_text
from tierwise.operators.joins import filter_by_incoming_keys
from tierwise.operators.labels import filter_invalid_labels
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.session import materialized, run_concurrently
from tierwise.sources import files, schemas
from tierwise.sources.clustered import BucketedCopy
from tierwise.sources.tables import TableReader
from tierwise.sources.versioned import AppendOnlyTable, VersionedTable
from tierwise.streaming.runner import StreamSchedule, deduplicate_stream

STATIC_LOOKUP = "fixed_lookup"
_DAILY_COUNTS_SCHEMA = "recorded_day date, tier int, n_complaints bigint"


def fixed_lookup(inputs: InputTables, output_dir: str) -> DataFrame:
    """Return the lookup snapshot saved on the stream's first run, so routing is consistent across restarts."""
    snapshot_table = AppendOnlyTable(
        inputs.spark, files.join(output_dir, STATIC_LOOKUP), lookup.get_entry_schema()
    )
    if not snapshot_table.has(0):
        snapshot_table.append(0, inputs.lookup)
    return snapshot_table.read([0])


def get_bucketed_lookup(
    spark: SparkSession,
    output_dir: str,
    source_dir: str,
    read_entries: Callable[[], DataFrame],
) -> BucketedCopy:
    """Return the stream's copy of the lookup that ``read_entries`` loads from ``source_dir``, bucketed by text."""
    return BucketedCopy(
        spark,
        files.join(output_dir, "clustered", "lookup"),
        TEXT_COL,
        source_dir,
        read_entries,
    )


def get_bucketed_input(
    spark: SparkSession, input_dir: str, output_dir: str, table_name: str, *columns: str
) -> BucketedCopy:
    """Return the stream's copy of an input table's ``columns``, bucketed by ID and kept in sync with the source."""
    bucketed_dir = files.join(output_dir, "clustered", table_name)
    source_pattern = TableReader(spark, input_dir).pattern(table_name)
    return BucketedCopy(
        spark,
        bucketed_dir,
        ID_COL,
        source_pattern,
        lambda: getattr(TableReader(spark, input_dir), table_name).select(*columns),
    )


def maintain_lookup(
    spark: SparkSession,
    input_dir: str,
    visits_dir: str,
    output_dir: str,
    schedule: StreamSchedule = StreamSchedule(),
) -> DataFrame:
    """Update the lookup table as labelled visits arrive. A conflicting acuity clears a text's lookup label.

    Texts come from the complaints in ``input_dir``. Each batch upserts only the texts it contains
    and quarantines the IDs of visits with invalid labels in ``bad_labels``.
    """
    lookup_table = VersionedTable(
        spark, files.join(output_dir, "lookup"), lookup.get_entry_schema(), [TEXT_COL]
    )
    quarantine_table = AppendOnlyTable(
        spark, files.join(output_dir, "bad_labels"), f"{ID_COL} string, {LABEL_COL} int"
    )
    bucketed_complaints = get_bucketed_input(
        spark, input_dir, output_dir, "chief_complaints", ID_COL, TEXT_COL
    )

    def upsert_label_counts(visits_df: DataFrame, batch_id: int) -> None:
        with materialized(
            lookup.count_labels(
                with_text(visits_df, bucketed_complaints.rows_for(visits_df))
            )
        ) as counts_df:
            lookup_table.upsert(
                batch_id,
                merge.updated_entries(lookup_table.read(before=batch_id), counts_df),
            )

    def process_batch(visits_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: upsert_label_counts(visits_df, batch_id),
            lambda: quarantine_table.append(batch_id, filter_invalid_labels(visits_df)),
        )

    schedule.run(
        schedule.arrivals(spark, visits_dir, schemas.LABELLED_VISITS_SCHEMA).select(
            ID_COL, LABEL_COL
        ),
        process_batch,
        output_dir,
    )
    lookup_df = lookup_table.read().select(
        TEXT_COL, "n_rows", "n_labels", "tier", "lookup_label"
    )
    return lookup_df.withColumnsRenamed(
        {"n_labels": "n_acuities", "lookup_label": "lookup_acuity"}
    )


def watch_daily_coverage(
    spark: SparkSession,
    input_dir: str,
    complaints_dir: str,
    output_dir: str,
    schedule: StreamSchedule = StreamSchedule(),
) -> DataFrame:
    """Count incoming complaints by day and tier, using the lookup built from the training tables in ``input_dir``.

    Complaints are deduplicated by ID, and excluded if they have no timestamp or belong
    to a labelled visit. Late-arriving complaints update the counts for the day they were recorded.
    """
    lookup_df = fixed_lookup(InputTables(spark, input_dir), output_dir)
    keys = ["recorded_day", "tier"]
    daily_counts_table = VersionedTable(
        spark, files.join(output_dir, "days"), _DAILY_COUNTS_SCHEMA, keys
    )
    labelled_ids = get_bucketed_input(
        spark, input_dir, output_dir, "visits_train", ID_COL
    )
    bucketed_lookup = get_bucketed_lookup(
        spark, output_dir, files.join(output_dir, STATIC_LOOKUP), lambda: lookup_df
    )

    def merge_daily_counts(
        complaints_df: DataFrame, stored_counts_df: DataFrame
    ) -> DataFrame:
        unlabelled_df = complaints_df.join(
            labelled_ids.rows_for(complaints_df), ID_COL, "left_anti"
        )
        text_counts_df = unlabelled_df.groupBy("recorded_day", TEXT_COL).agg(
            count("*").alias("n_complaints")
        )
        incoming_df = lookup.route_groups(
            text_counts_df, bucketed_lookup.rows_for(complaints_df)
        ).select(*keys, "n_complaints")
        existing_df = filter_by_incoming_keys(
            stored_counts_df,
            complaints_df.select("recorded_day").distinct(),
            "recorded_day",
        )
        return (
            existing_df.unionByName(incoming_df)
            .groupBy(*keys)
            .agg(F.sum("n_complaints").alias("n_complaints"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as complaints_df:
            daily_counts_table.upsert(
                batch_id,
                merge_daily_counts(
                    complaints_df, daily_counts_table.read(before=batch_id)
                ),
            )

    complaints_stream = (
        schedule.arrivals(spark, complaints_dir, schemas.COMPLAINTS_SCHEMA)
        .filter(isnotnull("recorded_at"))
        .select(ID_COL, TEXT_COL, col("recorded_at").cast("date").alias("recorded_day"))
    )
    schedule.run(
        deduplicate_stream(complaints_stream, ID_COL), process_batch, output_dir
    )
    daily_total = F.sum("n_complaints").over(Window.partitionBy("recorded_day"))
    return daily_counts_table.read().withColumn(
        "day_share", col("n_complaints") / daily_total
    )

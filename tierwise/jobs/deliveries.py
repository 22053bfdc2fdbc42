"""Upsert deliveries of new and corrected rows into a store of versioned tables.

The initial load copies a table from the input directory into the store. Each later delivery writes
only the changed rows, as a new version; see :mod:`tierwise.sources.versioned`.
If the input directory is also the store, all other jobs read the merged tables from then on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierwise.functions.numbers import missing_to_null
from tierwise.operators import lookup, merge
from tierwise.operators.joins import filter_by_incoming_keys
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.session import (
    materialize_as_parquet,
    create_scratch_dir,
    run_concurrently,
)
from tierwise.sources import files
from tierwise.sources.lines import ParsedLines
from tierwise.sources.versioned import VersionedTable

_INITIAL_LOAD_VERSION = 0


def _next_delivery_version(table: VersionedTable) -> int:
    return max(table.next_version(), _INITIAL_LOAD_VERSION + 1)


def _deduplicate_delivery(
    parsed: ParsedLines, store_dir: str, table_name: str, version: int
) -> DataFrame:
    """Deduplicate a delivery by id, and quarantine rejected lines under the version number."""
    return merge.deduplicate_delivery(
        parsed.quarantine(
            files.join(store_dir, "quarantine", table_name, str(version))
        ),
        ID_COL,
    )


def _upsert(
    store_dir: str,
    table_name: str,
    initial_df: DataFrame,
    parsed: ParsedLines,
    compared: str | None,
) -> DataFrame:
    """Upsert a delivery and return the full table with each row's ``merge_action`` and source ``line_id``."""
    spark = initial_df.sparkSession
    table = VersionedTable(
        spark, files.join(store_dir, table_name), initial_df.schema, [ID_COL]
    )
    version = _next_delivery_version(table)

    def stage_delivery() -> DataFrame:
        return materialize_as_parquet(
            _deduplicate_delivery(parsed, store_dir, table_name, version)
        )

    incoming, _ = run_concurrently(
        spark, stage_delivery, lambda: table.replace(_INITIAL_LOAD_VERSION, initial_df)
    )
    table.upsert(version, incoming)
    actions = merge.with_merge_action(
        incoming, table.read(before=version), ID_COL, compared
    )
    merged = table.read(before=version + 1).join(
        actions.select(ID_COL, "line_id", "merge_action"), ID_COL, "left"
    )
    return merged.fillna({"merge_action": "kept"})


def upsert_training_visits(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert delivered visits into the training table. An update overwrites the entire existing row."""
    inputs = InputTables(spark, input_dir)
    store_dir = store_dir or create_scratch_dir(spark, "store")
    existing_df = inputs.visits_train
    cleaned_df = existing_df.withColumns(
        {field.name: missing_to_null(field) for field in existing_df.schema}
    )
    merged = _upsert(
        store_dir, "visits_train", cleaned_df, inputs.delivered_visits, compared=None
    )
    return merged.select(ID_COL, "merge_action", *existing_df.drop(ID_COL).columns)


def upsert_complaints(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert delivered complaints into a side table with exactly one row per id."""
    inputs = InputTables(spark, input_dir)
    store_dir = store_dir or create_scratch_dir(spark, "store")
    existing_df = inputs.chief_complaints.dropDuplicates([ID_COL])
    merged = _upsert(
        store_dir,
        "chief_complaints",
        existing_df,
        inputs.delivered_complaints,
        compared=TEXT_COL,
    )
    return merged.select(ID_COL, TEXT_COL, "line_id", "merge_action")


def refresh_lookup(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update the lookup from both deliveries, and return the texts whose routing changed.

    The store tracks the (text, label) pair counted for each visit. For every affected visit, a delivery
    decrements the count of the old pair and increments that of the new one. This avoids a full
    recount and makes reapplying the same delivery idempotent.
    """
    inputs, store_dir = InputTables(spark, input_dir), store_dir or create_scratch_dir(
        spark, "store"
    )
    # Keep complaints with no matching visit, because the visit may arrive in a later delivery.
    texts = inputs.chief_complaints.select(ID_COL, TEXT_COL).dropDuplicates([ID_COL])
    initial_pairs = inputs.visits_train.select(ID_COL, LABEL_COL).join(
        texts, ID_COL, "full"
    )
    pairs_table = VersionedTable(
        spark, files.join(store_dir, "counted_pairs"), initial_pairs.schema, [ID_COL]
    )
    lookup_table = VersionedTable(
        spark, files.join(store_dir, "lookup"), lookup.get_entry_schema(), [TEXT_COL]
    )
    target_version = _next_delivery_version(pairs_table)

    def run_initial_load() -> None:
        pairs_table.replace(_INITIAL_LOAD_VERSION, initial_pairs)
        lookup_table.replace(
            _INITIAL_LOAD_VERSION,
            lookup.build_lookup(pairs_table.read(before=_INITIAL_LOAD_VERSION + 1)),
        )

    new_labels, new_texts, _ = run_concurrently(
        spark,
        lambda: _deduplicate_delivery(
            inputs.delivered_visits.select(ID_COL, LABEL_COL),
            store_dir,
            "lookup_visits",
            target_version,
        ),
        lambda: _deduplicate_delivery(
            inputs.delivered_complaints.select(ID_COL, TEXT_COL),
            store_dir,
            "lookup_complaints",
            target_version,
        ),
        run_initial_load,
    )
    pairs_table.upsert(
        target_version,
        merge.upsert_label_text_pairs(pairs_table.read(), new_labels, new_texts),
    )

    # Multiple versions are pending if an earlier run was interrupted between the two table writes.
    pending_versions = range(lookup_table.next_version(), target_version + 1)
    for version in pending_versions:
        new_pairs = pairs_table.written(version)
        deltas = materialize_as_parquet(
            merge.compute_label_count_deltas(
                filter_by_incoming_keys(
                    pairs_table.read(before=version), new_pairs, ID_COL
                ),
                new_pairs,
            )
        )
        lookup_table.upsert(
            version,
            merge.updated_entries(lookup_table.read(), deltas),
            delete_where=col("n_rows") == 0,
        )
    new_entries = lookup_table.written(*pending_versions)
    routing_changes = lookup.find_routing_changes(
        filter_by_incoming_keys(
            lookup_table.read(before=pending_versions[0]), new_entries, TEXT_COL
        ),
        new_entries,
    )
    return routing_changes.withColumnsRenamed(
        {"old_label": "old_acuity", "new_label": "new_acuity"}
    )

"""Upsert logic and incremental label count updates for batches of new and corrected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tierwise.operators.joins import filter_by_incoming_keys
from tierwise.operators.lookup import (
    merge_label_counts,
    count_labels,
    build_lookup_entries,
)
from tierwise.operators.ordering import get_latest_rows
from tierwise.roles import VISIT_ROLES, Roles


def deduplicate_delivery(incoming_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate incoming rows by ``key``, keeping the row with the highest ``line_id``."""
    return get_latest_rows(incoming_df, [key], ["line_id"])


def with_merge_action(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    compared: str | None = None,
) -> DataFrame:
    """Add ``merge_action``: ``inserted``, ``updated``, or ``kept`` if the ``compared`` column is unchanged."""
    matched_df = filter_by_incoming_keys(existing_df, incoming_df, key).select(
        key, struct(compared or key).alias("_old")
    )
    is_unchanged = (
        col("_old")[compared].eqNullSafe(col(compared)) if compared else lit(False)
    )
    action = (
        when(isnull("_old"), "inserted").when(is_unchanged, "kept").otherwise("updated")
    )
    return (
        incoming_df.join(matched_df, key, "left")
        .withColumn("merge_action", action)
        .drop("_old")
    )


def upsert_label_text_pairs(
    existing_df: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    roles: Roles = VISIT_ROLES,
) -> DataFrame:
    """Return the upserted id, label and text for each incoming id. Fields not supplied keep their existing value."""
    updates = {roles.label: labels, roles.text: texts}
    # Wrap values in a struct to distinguish an explicit null from a field that was not supplied.
    new_labels, new_texts = (
        df.select(roles.id, struct(name).alias(f"_new_{name}"))
        for name, df in updates.items()
    )
    matched_df = filter_by_incoming_keys(
        existing_df, labels.select(roles.id).union(texts.select(roles.id)), roles.id
    )
    merged_columns = [
        coalesce(f"_new_{name}", struct(name))[name].alias(name) for name in updates
    ]
    return (
        new_labels.join(new_texts, roles.id, "full")
        .join(matched_df, roles.id, "left")
        .select(roles.id, *merged_columns)
    )


def compute_label_count_deltas(
    before: DataFrame, after: DataFrame, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Compute the label count deltas from replacing the ``before`` rows with the ``after`` rows."""
    signed_df = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    return count_labels(signed_df, roles, weight="_sign")


def updated_entries(
    entries: DataFrame, deltas: DataFrame, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Return updated lookup entries for the texts in ``deltas``. ``n_rows`` is 0 for a text with no remaining rows."""
    current_counts = filter_by_incoming_keys(entries, deltas, roles.text).select(
        *deltas.columns
    )
    return build_lookup_entries(
        merge_label_counts(current_counts.union(deltas), roles), roles
    )

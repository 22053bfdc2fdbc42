"""Enrichment of visits with side tables and derived columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit, struct

from tierwise.functions.columns import named, quoted
from tierwise.functions.numbers import to_double_array, measured, array_sum_skip_missing
from tierwise.operators.joins import prefilter_for_join
from tierwise.roles import VISIT_ROLES, Roles


def attach_side_table(
    rows: DataFrame, side: DataFrame, key: str, marker: str | None = None
) -> DataFrame:
    """Left-join ``side`` to ``rows``, assuming side rows that share a key are exact duplicates.

    The row count is preserved: duplicates are dropped before the shuffle. The optional boolean
    column ``marker`` flags matched rows. A side table grows with the number of visits,
    so it is never broadcast; subsequent side table joins reuse the same partitioning.
    """
    side_columns = [name for name in side.columns if name != key]
    if conflicting_columns := sorted(set(side_columns) & set(rows.columns)):
        raise ValueError(f"The side table repeats the columns {conflicting_columns}.")
    # Pack the columns into a struct so deduplication uses a single aggregate, which also sorts for the join.
    deduped_df = side.select(
        key, struct(*map(quoted, side_columns)).alias("_side")
    ).dropDuplicates([key])
    marker_columns = [isnotnull("_side").alias(marker)] if marker else []
    return (
        rows.join(deduped_df.hint("merge"), key, "left")
        .select("*", "_side.*", *marker_columns)
        .drop("_side")
    )


def with_text(
    visits: DataFrame, complaints: DataFrame, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Add the complaint text to each visit, or null if it has none."""
    return enrich(visits, complaints, None, roles)


def with_history(
    visits: DataFrame, history: DataFrame | None, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Add all history columns to materialized ``visits``. For small inputs, only matching history is shuffled."""
    return (
        visits
        if history is None
        else enrich(visits, None, prefilter_for_join(history, visits, roles.id), roles)
    )


def enrich(
    visits: DataFrame,
    complaints: DataFrame | None,
    history: DataFrame | None,
    roles: Roles = VISIT_ROLES,
    mark_matches: bool = False,
) -> DataFrame:
    """Add the complaint text and all history columns to ``visits``.

    Either side table may be ``None``. ``mark_matches`` adds ``has_complaint`` and ``has_history``.
    """
    if complaints is not None:
        texts = complaints.select(roles.id, roles.text)
        visits = attach_side_table(
            visits, texts, roles.id, "has_complaint" if mark_matches else None
        )
    if history is not None:
        visits = attach_side_table(
            visits, history, roles.id, "has_history" if mark_matches else None
        )
    return visits


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, tagging each row with its ``split``. Missing columns are filled with null."""
    return train.withColumn("split", lit("train")).unionByName(
        test.withColumn("split", lit("test")), allowMissingColumns=True
    )


def build_derived_columns(
    columns: Sequence[str], roles: Roles = VISIT_ROLES
) -> dict[str, Column]:
    """Build expressions for the interaction products and the count of set flags, keyed by column name.

    A product is null if either factor is null. Derived columns whose inputs are not in ``columns`` are skipped.
    """
    derived = {
        name: measured(named(first)) * measured(named(second))
        for name, first, second in roles.products
        if first in columns and second in columns
    }
    if flags := [name for name in columns if name.startswith(roles.flag_prefix)]:
        derived[roles.flag_total] = array_sum_skip_missing(to_double_array(flags)).cast(
            "int"
        )
    return derived

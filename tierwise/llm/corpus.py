"""Column expressions for document tables, and helpers that add result columns to any input schema."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

ID, TEXT = "doc_id", "text"


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col(ID).cast("long")


def text_or_empty() -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(col(TEXT).cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def version() -> Column:
    """Return a hash of the text, used to distinguish and order rows that share an id."""
    return xxhash64(text_or_empty())


def id_join_key() -> Column:
    """Return the id as a join key. Null ids fall back to the text hash to avoid partition skew."""
    return coalesce(doc_id(), version())


def row_hash() -> Column:
    """Return a hash of the id and text, which identifies duplicate rows."""
    return xxhash64(doc_id(), text_or_empty())


def uniform(*columns: Column) -> Column:
    """Return a hash-based pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def _unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, overwriting columns with the same names."""
    temp_name = _unused_column_name(df)
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_results(
    df: DataFrame,
    key: Column,
    results_df: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results_df`` on ``key`` and add the fields of ``build_struct(match)`` as columns.

    ``results_df`` must have at most one row per key. ``match`` is that row as a struct, or null if there is none.
    """
    temp_name = _unused_column_name(df)
    joined = df.join(
        results_df.select(struct("*").alias(temp_name)),
        key == col(temp_name)["key"],
        "left",
    )
    return with_struct_fields(joined, build_struct(col(temp_name))).drop(temp_name)


def bounded_sample(
    df: DataFrame, max_rows: int, key: Column, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from the ``max_rows`` rows with the lowest hash of ``key``, ordered by that hash.

    Rows are pre-sampled so that the columns are computed for only slightly more rows than are returned.
    """
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    sampled = df.filter(uniform(key) < fraction).select(
        uniform(key).alias("_draw"), *columns
    )
    return sampled.orderBy("_draw").limit(max_rows).drop("_draw")

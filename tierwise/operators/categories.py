"""Category frequencies and frequency encoding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    try_divide,
)

from tierwise.functions.columns import collection_literal, named, quoted
from tierwise.operators.folds import (
    build_out_of_fold_counts,
    get_out_of_fold_count_names,
)
from tierwise.operators.joins import KeyedTable, estimate_row_bytes

ENCODED_SUFFIX = "_enc"
# A column's mapping is inlined instead of joined if it fits in this size (about 50 values).
INLINE_BYTES = 8 * 2**10
_JOIN_KEYS = ("column_name", "category_value")


def unpivot_categories(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot the string ``columns`` into ``column_name`` and ``category_value``, dropping null values."""
    values = [quoted(name) for name in columns] or [
        lit(None).cast("string").alias("none")
    ]
    return df.unpivot(list(keep), values, *_JOIN_KEYS).filter(
        isnotnull("category_value")
    )


def category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each distinct value's ``n_rows`` and ``share`` of its column's non-null values in one scan."""
    counts = (
        unpivot_categories(df, columns)
        .groupBy(*_JOIN_KEYS)
        .agg(count("*").alias("n_rows"))
    )
    column_totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("total"))
    frequency = col("n_rows") / col("total")
    return counts.join(broadcast(column_totals), "column_name").select(
        *_JOIN_KEYS, "n_rows", frequency.alias("share")
    )


def compute_out_of_fold_frequencies(
    folds_df: DataFrame, columns: Sequence[str], n_folds: int
) -> DataFrame:
    """Compute each value's ``shares`` array in one scan. Element k is its relative frequency outside fold k."""
    count_names = get_out_of_fold_count_names(n_folds).values()
    counts = (
        unpivot_categories(folds_df, columns, "fold")
        .groupBy(*_JOIN_KEYS)
        .agg(*build_out_of_fold_counts(n_folds))
    )
    column_totals = counts.groupBy("column_name").agg(
        *(F.sum(name).alias(f"total_{name}") for name in count_names)
    )
    frequencies = array(*(try_divide(name, f"total_{name}") for name in count_names))
    return counts.join(broadcast(column_totals), "column_name").select(
        *_JOIN_KEYS, frequencies.alias("shares")
    )


class CategoryLookup:
    """Encodes categorical columns using a materialized long-format lookup table.

    The strategy depends on the estimated size of each column's mapping. Small mappings are inlined
    as map literals; larger ones are joined and never collected to Python.
    """

    def __init__(self, lookup_df: DataFrame, columns: Sequence[str], code: str):
        table = lookup_df.select(*_JOIN_KEYS, code)
        sizes = dict(
            table.groupBy("column_name").agg(F.sum(estimate_row_bytes(table))).collect()
        )
        inline_maps = {
            name: {} for name in columns if sizes.get(name, 0) <= INLINE_BYTES
        }
        for name, value, encoded_value in table.filter(
            col("column_name").isin(*inline_maps)
        ).collect():
            inline_maps[name][value] = encoded_value

        def select_mapping(name: str) -> DataFrame:
            return (
                table.filter(col("column_name") == name)
                .drop("column_name")
                .toDF(name, name + ENCODED_SUFFIX)
            )

        map_type = f"map<string, {dict(table.dtypes)[code]}>"
        self._inlined = {
            name + ENCODED_SUFFIX: collection_literal(codes, map_type)[named(name)]
            for name, codes in inline_maps.items()
        }
        self._joined = [
            KeyedTable(select_mapping(name), [name], sizes[name])
            for name in columns
            if name not in inline_maps
        ]

    def attach(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add ``<column>_enc`` for every column. Null and unseen values are encoded as null."""
        encoded_df = df
        for table in self._joined:
            encoded_df = table.attach(encoded_df, row_id, key_source=df)
        return encoded_df.withColumns(self._inlined)


def encode_by_fold(
    folds_df: DataFrame, frequencies: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Add ``<column>_enc`` from the materialized output of :func:`compute_out_of_fold_frequencies`.

    Values that appear in no other fold are encoded as 0.
    """
    encoded_names = [name + ENCODED_SUFFIX for name in columns]
    encodings = {
        name: coalesce(get(named(name), col("fold") - 1), lit(0.0))
        for name in encoded_names
    }
    return (
        CategoryLookup(frequencies, columns, "shares")
        .attach(folds_df, row_id)
        .withColumns(encodings)
    )

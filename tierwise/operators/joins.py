"""Skew-resistant joins to tables with one row per join key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tierwise.functions.columns import quoted, sum_or_zero
from tierwise.session import materialize

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 50_000
# More salts per key would only replicate its lookup row further.
MAX_SALTS = 65_536
# A key outside the 100,000 most frequent accounts for under 0.001% of the rows, and is joined without salting.
MAX_SALTED_KEYS = 100_000


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the hash table size of a row of scalars and numeric arrays, erring on the high side."""
    size = lit(32 + 24 * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype == "string":
            size += zeroifnull(octet_length(quoted(name)))
        elif dtype.startswith("array"):
            size += 8 * zeroifnull(array_size(quoted(name)))
    return size


@dataclass(frozen=True)
class KeyedTable:
    """A materialized table with at most one row per key, and its estimated size in bytes."""

    frame: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str]) -> "KeyedTable":
        """Materialize ``df`` and estimate its size."""
        materialized_df = materialize(df)
        return cls(
            materialized_df,
            keys,
            materialized_df.agg(
                sum_or_zero(estimate_row_bytes(materialized_df))
            ).first()[0],
        )

    def attach(
        self, df: DataFrame, row_id: str, key_source: DataFrame | None = None
    ) -> DataFrame:
        """Left-join this table to ``df``, using a broadcast join if the table is small and a salted join otherwise."""
        if self.n_bytes <= BROADCAST_BYTES:
            return df.join(broadcast(self.frame), list(self.keys), "left")
        return salted_join(df, self.frame, self.keys, row_id, key_source)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` to ``df``, salting skewed keys (including null) by a hash of ``row_id``.

    Only lookup rows with skewed keys are replicated, once per salt. Key counts are exact, so both sides
    agree on the salts, and are computed in the same query, so shuffles upstream of ``df`` are reused.
    Pass ``key_source`` if the same keys are cheaper to count from another DataFrame.
    """
    key_hash = xxhash64(*map(quoted, keys))
    skewed_keys = broadcast(
        (df if key_source is None else key_source)
        .groupBy(key_hash.alias("_digest"))
        .agg(least(ceil(count("*") / ROWS_PER_SALT), lit(MAX_SALTS)).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_digest")
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.withColumn("_digest", key_hash).join(
            skewed_keys, "_digest", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_digest", "_salts")

    salted_df = add_salt(df, pmod(xxhash64(row_id), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )


def filter_by_incoming_keys(
    existing_df: DataFrame, incoming_df: DataFrame, *keys: str
) -> DataFrame:
    """Return the rows of ``existing_df`` whose key appears in ``incoming_df``.

    Spark can broadcast a small incoming batch in this semi-join, but not in the outer joins that
    follow, so filtering first avoids shuffling the full existing table.
    """
    return existing_df.join(incoming_df.select(*keys), list(keys), "left_semi")


def prefilter_for_join(lookup_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter ``lookup_df`` to the join keys in the materialized ``df``, unless they are too large to broadcast."""
    keys = df.select(key)
    if keys.agg(sum_or_zero(estimate_row_bytes(keys))).first()[0] > BROADCAST_BYTES:
        return lookup_df
    return filter_by_incoming_keys(lookup_df, broadcast(keys), key)

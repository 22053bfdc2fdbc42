"""Exact all-pairs cosine similarity search over embeddings, using tiled int8 products with rigorous error bounds.

A unit vector ``u`` is quantised to int8 codes and a scale, with ``e`` the norm of the quantisation error. By the
Cauchy-Schwarz inequality, the dot product of two quantised vectors is within ``e + e' + e e'`` of their cosine.

1. Deduplicate identical vectors and hash-partition the rest by id into fixed-size tiles, so clusters cause no skew.
2. Multiply each pair of tiles using only the quantised codes. Each tile pair emits the vectors that have a
   candidate match, at most once each, rather than the candidate pairs themselves.
3. Join only those vectors back to their full values, and verify only the candidate pairs in double precision.

There are no false negatives. The cost is quadratic in the number of distinct vectors, split into equal, bounded tasks.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tierwise.functions.columns import sum_or_zero
from tierwise.llm.components import connected_components, union_components
from tierwise.llm.runtime import keep, prepare_executors, workspace
from tierwise.operators.joins import salted_join

VECTOR_ID, EMBEDDING = "vec_id", "embedding"
TILE_VECTORS, TILE_VALUES = 8192, 2**21

_BLOCK_ROWS = 128
_MAX_RECOMPUTED_VALUES = 2**20
# Well above the double-precision rounding error of any sum in this module.
_ROUNDING_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated by ``codes * scales``, with the L2 error of each bounded by ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise each row of ``vectors`` to unit length and quantise it to int8."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None])
    return QuantisedVectors(
        codes.astype(np.int8),
        scales,
        np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        + _ROUNDING_TOLERANCE,
    )


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs whose cosine may reach ``threshold``, one block of ``left`` at a time."""
    # Matrix multiplication is fastest in floating point, and is exact while the integer sums fit in the mantissa.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    right_transposed = right.codes.astype(exact_dtype).T
    # A bound based on the right tile's worst-case error and scale prunes nearly all pairs with one comparison.
    min_estimates = threshold + 1 - (1 + left.errors) * (1 + right.errors.max())
    min_products = np.where(
        min_estimates > 0,
        np.floor(min_estimates / left.scales / right.scales.max()),
        -np.inf,
    ).astype(exact_dtype)
    for start in range(0, len(left.codes), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        products = left.codes[block].astype(exact_dtype) @ right_transposed
        left_idx, right_idx = np.divmod(
            np.flatnonzero(products >= min_products[block, None]), len(right.codes)
        )
        estimates = (
            products[left_idx, right_idx]
            * left.scales[left_idx + start]
            * right.scales[right_idx]
        )
        is_candidate = (
            estimates
            + (1 + left.errors[left_idx + start]) * (1 + right.errors[right_idx])
            - 1
            >= threshold
        )
        yield left_idx[is_candidate] + start, right_idx[is_candidate]


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines and prevents overflow or underflow when squaring."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _pack_tile(rows: pa.Table) -> pa.Table:
    codes, scales, errors = quantise(_to_scaled_matrix(rows))
    packed = {
        "nodes": [rows["node"].to_numpy()],
        "codes": [codes.tobytes()],
        "scales": [scales],
        "errors": [errors],
    }
    return pa.table({"width": rows["width"][:1], "tile": rows["tile"][:1]} | packed)


def _unpack_tile(tiles: pa.Table, row_idx: int) -> tuple[np.ndarray, QuantisedVectors]:
    nodes, scales, errors = (
        tiles[name][row_idx].values.to_numpy() for name in ("nodes", "scales", "errors")
    )
    codes = np.frombuffer(tiles["codes"][row_idx].as_py(), np.int8).reshape(
        len(nodes), -1
    )
    return nodes, QuantisedVectors(codes, scales, errors)


def _screen_candidates(tiles: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes with a candidate match across this tile pair, or within one tile if ``low`` equals ``high``."""
    (left_nodes, left), (right_nodes, right) = _unpack_tile(tiles, 0), _unpack_tile(
        tiles, len(tiles) - 1
    )
    left_mask = np.zeros(len(left_nodes), bool)
    right_mask = np.zeros(len(right_nodes), bool)
    if len(tiles) == 2 or tiles["low"][0] == tiles["high"][0]:
        for left_idx, right_idx in find_candidate_pairs(left, right, threshold):
            is_distinct = left_nodes[left_idx] != right_nodes[right_idx]
            left_mask[left_idx[is_distinct]] = right_mask[right_idx[is_distinct]] = True
    nodes = np.union1d(left_nodes[left_mask], right_nodes[right_mask])
    return (
        tiles.select(["width", "low", "high"])
        .take(np.zeros_like(nodes))
        .append_column("node", pa.array(nodes))
    )


def _verify_candidates(cell: pa.Table, threshold: float) -> pa.Table:
    """Verify the candidates in one tile pair, returning each linked node's degree and smallest connected node."""
    cell = cell.sort_by("node")
    vectors = _to_scaled_matrix(cell)
    norms = np.linalg.norm(vectors, axis=1)
    nodes, n_copies, tiles = (
        cell[name].to_numpy() for name in ("node", "n_copies", "tile")
    )
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    left_rows = np.flatnonzero(tiles == low)
    right_rows = np.flatnonzero(tiles == high)
    labels = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for left_idx, right_idx in find_candidate_pairs(
        quantise(vectors[left_rows]), quantise(vectors[right_rows]), threshold
    ):
        pairs = np.stack([left_rows[left_idx], right_rows[right_idx]])[
            :, (low != high) | (left_idx < right_idx)
        ]
        for left, right in np.array_split(
            pairs,
            pairs.shape[1] * vectors.shape[1] // _MAX_RECOMPUTED_VALUES + 1,
            axis=1,
        ):
            is_match = (
                np.vecdot(vectors[left], vectors[right]) / (norms[left] * norms[right])
                >= threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(n_links, left, n_copies[right])
            np.add.at(n_links, right, n_copies[left])
            union_components(labels, left, right)
    return pa.table(
        {"node": nodes, "parent": nodes[labels], "n_links": n_links}
    ).filter(n_links > 0)


def _build_similarity_edges(distinct_vectors: DataFrame, threshold: float) -> DataFrame:
    n_vectors, n_values = distinct_vectors.agg(count("*"), sum_or_zero("width")).first()
    n_tiles = max(
        1, math.ceil(n_vectors / TILE_VECTORS), math.ceil(n_values / TILE_VALUES)
    )
    tiled_vectors = distinct_vectors.drop("digest").withColumn(
        "tile", pmod(xxhash64("node"), lit(n_tiles))
    )
    tiles = tiled_vectors.groupBy("width", "tile").applyInArrow(
        _pack_tile,
        "width int, tile long, nodes array<long>, codes binary, scales array<double>, errors array<double>",
    )
    cell_keys = ["width", "low", "high"]
    candidates = (
        tiles.withColumn("other", explode(sequence(lit(0), lit(n_tiles - 1))))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .groupBy(*cell_keys)
        .applyInArrow(
            lambda tile_pair: _screen_candidates(tile_pair, threshold),
            "width int, low long, high long, node long",
        )
    )
    return (
        candidates.join(tiled_vectors.drop("width"), "node")
        .groupBy(*cell_keys)
        .applyInArrow(
            lambda rows: _verify_candidates(rows, threshold),
            "node long, parent long, n_links long",
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def embedding_components(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Cluster vectors into connected components, linking pairs with a cosine similarity of at least ``threshold``.

    Returns one row per input row. ``n_links`` is the number of other directly linked vectors, ``component_id`` is
    the minimum ``vec_id`` in the component, and ``kept`` is true for the vector with that id.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, is never linked, and
    neither are vectors of different dimensions. A row with a null id has no links and a null component, and is
    kept. Rows that share an id are treated as one vector, the minimum of their valid embeddings. Other columns
    are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    prepare_executors(embeddings.sparkSession)
    input_df = embeddings.select(
        col(VECTOR_ID).cast("long"), col(EMBEDDING).cast("array<double>")
    ).toDF("id", "vector")
    with workspace(embeddings.sparkSession) as materialize:
        vectors = materialize(
            input_df.filter(col("id").isNotNull() & _is_finite_nonzero(col("vector")))
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
            .withColumn(
                "digest", array(*(xxhash64(lit(seed), "vector") for seed in range(2)))
            )
        )
        distinct_vectors = materialize(
            vectors.groupBy("digest")
            .agg(
                F.min("id").alias("node"),
                count("*").alias("n_copies"),
                first("vector").alias("vector"),
            )
            .withColumn("width", size("vector"))
        )
        edges = materialize(_build_similarity_edges(distinct_vectors, threshold))
        results_by_digest = (
            distinct_vectors.join(
                edges.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(connected_components(edges, materialize), "node", "left")
            .select(
                "digest",
                (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
                coalesce("component_id", "node").alias("component_id"),
            )
        )
        results_by_id = salted_join(
            vectors.select("id", "digest"), results_by_digest, ["digest"], "id"
        )
        component_id = coalesce("component_id", "id")
        return keep(
            input_df.join(results_by_id, "id", "left").select(
                col("id").alias(VECTOR_ID),
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
        )

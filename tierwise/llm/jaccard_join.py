"""Clusters documents by the exact Jaccard similarity of their word shingles, using a parity-sketch join.

1. Sketches have more blocks than two similar sets can differ in (:mod:`tierwise.llm.parity_sketch`). A document
   that shares too few blocks with the rest of the corpus cannot match, which prunes most documents.
2. Identical sets are deduplicated. Each distinct set is indexed by its rarest blocks, one more than can differ
   (prefix filtering), so by the pigeonhole principle similar sets share an indexed block. Blocks that come from
   boilerplate are rarely indexed.
3. Near-duplicates share hundreds of blocks. Blocks whose containing sets have the same minimum hash form one
   *neighbourhood*, so a set is shuffled to a few neighbourhoods rather than once per block.
4. Within a neighbourhood, pairs are filtered by Hamming distance and verified on their shingles. Pairs that are
   already connected are skipped, and each task emits at most one edge per set.

A large neighbourhood is partitioned into tiles. Edges are first built within each tile, which connects a cluster
of near-duplicates in linear time. Only the sets outside that cluster are then compared across tiles.

Computing degrees cannot skip connected pairs. Every edge lies within a component, so each component's distinct
sets are tiled again, and a matrix product gives the intersection sizes of all pairs in a *cell* (a pair of tiles).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tierwise.llm.components import connected_components
from tierwise.llm.corpus import ID, TEXT, doc_id, id_join_key, text_bytes
from tierwise.llm.parity_sketch import (
    Threshold,
    block_keys,
    parity_sketch,
    hash_shingles,
)
from tierwise.llm.ranges import coverage_mask
from tierwise.llm.repeats import find_candidate_ranges
from tierwise.llm.runtime import Materializer, make_batched_udf, keep, workspace
from tierwise.operators.joins import salted_join

TILE_SHINGLES = 400_000
# Fixed cost per set, in shingles, so that the tile size also bounds the number of sets in a tile.
_SET_OVERHEAD = 256
_SHINGLES_PER_PRODUCT = 2048


def _block_keys_by_band(
    shingles: np.ndarray, threshold: Threshold
) -> dict[int, np.ndarray]:
    return {
        band: block_keys(shingles, band, threshold.n_blocks(band))
        for band in threshold.bands(len(shingles))
    }


def _hash_document_blocks(
    text: bytes, shingle_words: int, threshold: Threshold
) -> tuple[np.ndarray, np.ndarray]:
    shingles = hash_shingles(text, shingle_words)
    keys = np.concatenate(
        [shingles[:0], *_block_keys_by_band(shingles, threshold).values()]
    )
    return keys, np.arange(len(keys) + 1)


def _profile_shingle_set(
    text: bytes, suspects: list[int] | None, shingle_words: int, threshold: Threshold
) -> tuple:
    """Return the shingle set's size, plus its digest and serialised shingles if enough of its blocks occur elsewhere."""
    shingles = hash_shingles(text, shingle_words)
    offset = 0
    for band in threshold.bands(len(shingles)):
        end = offset + threshold.n_blocks(band)
        if coverage_mask(suspects, end)[offset:].sum() > threshold.n_spare(
            len(shingles), band
        ):
            return len(shingles), xxh3_128_digest(shingles), shingles.tobytes()
        offset = end
    return len(shingles), None, None


def _build_sketches(packed: bytes, threshold: Threshold) -> list[tuple]:
    shingles = np.frombuffer(packed, np.uint64)
    return [
        (band, threshold.n_spare(len(shingles), band), keys.view(np.int64))
        for band, keys in _block_keys_by_band(shingles, threshold).items()
    ]


def _assign_neighbourhoods(shingle_sets: DataFrame) -> DataFrame:
    """Assign each set to the neighbourhoods of its rarest blocks, as ``hood``, ``band``, ``digest``, ``n_shingles``."""
    blocks = (
        shingle_sets.select("digest", "n_shingles", inline("sketches"))
        .withColumn("block", explode("keys"))
        .drop("keys")
    )
    block_stats = blocks.groupBy("block").agg(
        count("*").alias("n_holders"), F.min(xxhash64("digest", "band")).alias("hood")
    )
    is_shared = col("n_holders") > 1
    prefix_neighbourhoods = F.slice(
        "rarest_first.hood", 1, greatest(size("rarest_first") - col("n_spare"), lit(0))
    )
    return (
        salted_join(blocks, block_stats.filter(is_shared), ["block"], "digest")
        .filter(is_shared)
        .groupBy("digest", "band", "n_shingles", "n_spare")
        .agg(
            sort_array(collect_list(struct("n_holders", "block", "hood"))).alias(
                "rarest_first"
            )
        )
        .select(
            explode(array_distinct(prefix_neighbourhoods)).alias("hood"),
            "band",
            "digest",
            "n_shingles",
        )
    )


def _build_cell_edges(cell: pa.Table, threshold: Threshold) -> pa.Table:
    """Return an edge from each ``node`` to the smallest node in its connected component within this cell."""
    nodes = cell["node"].to_numpy()
    shingle_sets = [
        np.frombuffer(packed, np.uint64) for packed in cell["shingles"].to_pylist()
    ]
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    n_blocks = threshold.n_blocks(cell["band"][0].as_py())
    sketches = np.stack(
        [parity_sketch(shingles, n_blocks) for shingles in shingle_sets]
    )
    labels = nodes.copy()
    for i in range(1, len(shingle_sets)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = threshold.allows(distances, sizes[candidates] + sizes[i])
        candidates = candidates[within_bound][np.argsort(distances[within_bound])]
        while len(candidates := candidates[labels[candidates] != labels[i]]):
            if threshold.holds(shingle_sets[i], shingle_sets[candidates[0]]):
                low, high = sorted((labels[i], labels[candidates[0]]))
                labels[labels == high] = low
            candidates = candidates[1:]
    return pa.table({"node": nodes, "parent": labels}).filter(labels != nodes)


def _build_edges(
    members: DataFrame, cells: Column, shingle_sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Join each member to its ``node`` and ``shingles``, replicate it to its ``cells``, and build edges per cell."""
    return (
        members.join(shingle_sets.select("digest", "node", "shingles"), "digest")
        .select("hood", explode(cells).alias("cell"), "band", "node", "shingles")
        .groupBy("hood", "cell")
        .applyInArrow(
            lambda cell: _build_cell_edges(cell, threshold), "node long, parent long"
        )
    )


def _n_tiles(load: Column | str, n_sets: Column | str) -> Column:
    return least(ceil(try_divide(load, lit(TILE_SHINGLES))), n_sets)


def _total_load() -> Column:
    return F.sum(col("n_shingles") + _SET_OVERHEAD)


def _build_intra_tile_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Build edges within each tile. Each set is hashed to two tiles so that a cluster split across tiles connects."""
    tiles = [
        pmod(xxhash64("digest", "hood", lit(seed)), "n_tiles") for seed in range(2)
    ]
    return _build_edges(members, array_distinct(array(*tiles)), shingle_sets, threshold)


def _build_cross_tile_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Compare the members outside each neighbourhood's largest component, identified by ``node``, with all others."""
    component_sizes = members.groupBy("hood", "node").agg(
        _total_load().alias("load"), count("*").alias("n_sets")
    )
    largest = F.max(struct("load", "n_sets", "node"))
    tile_layouts = component_sizes.groupBy("hood").agg(
        largest["node"].alias("family"),
        _n_tiles(largest["load"], largest["n_sets"]).alias("n_inner"),
        _n_tiles(
            F.sum("load") - largest["load"], F.sum("n_sets") - largest["n_sets"]
        ).alias("n_outer"),
    )
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    set_hash = xxhash64("digest")
    in_largest_component = col("node") == col("family")
    tile = when(in_largest_component, n_outer + pmod(set_hash, n_inner)).otherwise(
        pmod(set_hash, n_outer)
    )
    paired_tiles = sequence(
        lit(0), when(in_largest_component, n_outer).otherwise(n_outer + n_inner) - 1
    )
    cells = transform(
        paired_tiles,
        lambda other: shiftleft(least(tile, other), 32) + greatest(tile, other),
    )
    unresolved_members = salted_join(members, tile_layouts, ["hood"], "digest").filter(
        n_outer > 0
    )
    return _build_edges(
        unresolved_members.withColumn("cells", cells).drop("node"),
        col("cells"),
        shingle_sets,
        threshold,
    )


def _build_similarity_edges(
    shingle_sets: DataFrame, threshold: Threshold, materialize: Materializer
) -> DataFrame:
    """Return edges that connect the nodes of two distinct sets if and only if a path of similar sets connects them."""
    members = materialize(_assign_neighbourhoods(shingle_sets))
    sizes = members.groupBy("hood").agg(
        count("*").alias("n_sets"), _n_tiles(_total_load(), count("*")).alias("n_tiles")
    )
    members = materialize(
        salted_join(members, sizes, ["hood"], "digest").filter(col("n_sets") > 1)
    )
    edges = _build_intra_tile_edges(members, shingle_sets, threshold)
    multi_tile_members = members.filter(col("n_tiles") > 1)
    if multi_tile_members.isEmpty():
        return edges

    components = connected_components(edges, materialize)
    shingle_sets = shingle_sets.join(components, "node", "left").withColumn(
        "node", coalesce("component_id", "node")
    )
    multi_tile_members = materialize(
        multi_tile_members.join(shingle_sets.select("digest", "node"), "digest")
    )
    return components.toDF("node", "parent").union(
        _build_cross_tile_edges(multi_tile_members, shingle_sets, threshold)
    )


def _intersection_sizes(
    shingle_sets: list[np.ndarray], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the sets at ``left_idx`` and ``right_idx``. Not valid for self-pairs."""
    set_idx = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
    _, shingle_idx, shingle_counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts > 1
    column_idx = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[shingle_idx]
    n_columns = is_shared.sum()
    overlaps = np.zeros((len(left_idx), len(right_idx)), np.int64)
    for start in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        end = min(start + _SHINGLES_PER_PRODUCT, n_columns)
        incidence = np.zeros((len(shingle_sets), end - start), np.float32)
        in_batch = (start <= column_idx) & (column_idx < end)
        incidence[set_idx[in_batch], column_idx[in_batch] - start] = 1
        overlaps += (incidence[left_idx] @ incidence[right_idx].T).astype(np.int64)
    return overlaps


def _count_cell_edges(cell: pa.Table, threshold: Threshold) -> pa.Table:
    """For each set in a cell, sum ``n_copies`` over the similar sets in the paired tile, which may be its own."""
    shingle_sets = [
        np.frombuffer(packed, np.uint64) for packed in cell["shingles"].to_pylist()
    ]
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    n_copies = cell["n_copies"].to_numpy()
    left, right = (
        np.flatnonzero(cell["tile"].to_numpy() == cell[side].to_numpy())
        for side in ("low", "high")
    )
    size_sums = sizes[left, None] + sizes[right]
    is_similar = threshold.allows(
        size_sums - 2 * _intersection_sizes(shingle_sets, left, right), size_sums
    ) & (left[:, None] != right)
    n_links = np.zeros(len(shingle_sets), np.int64)
    n_links[left], n_links[right] = (
        is_similar @ n_copies[right],
        n_copies[left] @ is_similar,
    )
    return pa.table({"digest": cell["digest"], "n_links": n_links}).filter(n_links > 0)


def _compute_degrees(
    shingle_sets: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    threshold: Threshold,
) -> DataFrame:
    """Return each set's ``digest`` and ``n_links``, the degree of any document with that set."""
    copy_counts = candidates.groupBy("digest").agg(count_distinct(ID).alias("n_copies"))
    members = (
        shingle_sets.join(copy_counts, "digest")
        .join(components, "node", "left")
        .select(
            coalesce("component_id", "node").alias("group"),
            "digest",
            "n_shingles",
            "n_copies",
            "shingles",
        )
    )
    sizes = members.groupBy("group").agg(
        count("*").alias("n_sets"), _n_tiles(_total_load(), count("*")).alias("n_tiles")
    )
    near_duplicate_counts = (
        salted_join(members, sizes, ["group"], "digest")
        .filter(col("n_sets") > 1)
        .withColumn("tile", pmod(xxhash64("digest"), "n_tiles"))
        .withColumn("partner", explode(sequence(lit(0), col("n_tiles") - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda cell: _count_cell_edges(cell, threshold),
            "digest binary, n_links long",
        )
    )
    exact_duplicate_counts = copy_counts.select("digest", col("n_copies") - 1)
    return (
        near_duplicate_counts.union(exact_duplicate_counts)
        .groupBy("digest")
        .agg(F.sum("n_links").alias("n_links"))
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the connected component) per row.

    Each document is represented by its set of ``shingle_words``-word shingles, after splitting on ASCII whitespace
    and lowercasing A to Z. A text with fewer words is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``similarity``. Shingles are compared by 64-bit hash, and texts are never truncated.

    A text that is null or has no words has no shingles and is never linked. A row with a null id is never linked
    and has a null component. Rows that share an id each report their own size, and belong to one component. Other
    columns are ignored, and empty input gives an empty result.

    ``count_links`` adds ``n_links``, the exact number of other documents directly linked to each one. Rows with the
    same id and shingle set count as one document. The cost is quadratic in the number of distinct sets per component.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word.")
    spark = docs.sparkSession
    threshold = Threshold.at(similarity)
    options = {"shingle_words": shingle_words, "threshold": threshold}
    profile_udf = make_batched_udf(
        spark,
        partial(_profile_shingle_set, **options),
        "n_shingles long, digest binary, shingles binary",
    )
    sketch_udf = make_batched_udf(
        spark,
        partial(_build_sketches, threshold=threshold),
        "array<struct<band: int, n_spare: int, keys: array<long>>>",
    )
    with workspace(spark) as materialize:
        candidate_ranges = materialize(
            find_candidate_ranges(docs, partial(_hash_document_blocks, **options))
        ).withColumnRenamed(ID, "key")
        profiles = materialize(
            docs.select(
                doc_id().alias(ID), id_join_key().alias("key"), text_bytes().alias(TEXT)
            )
            .join(candidate_ranges, "key", "left")
            .select(ID, "key", profile_udf(TEXT, "suspects").alias("profile"))
            .select(ID, "key", "profile.*")
        )
        candidates = profiles.filter(col("digest").isNotNull())
        shingle_sets = materialize(
            candidates.groupBy("digest", "n_shingles")
            .agg(F.min(ID).alias("node"), first("shingles").alias("shingles"))
            .withColumn("sketches", sketch_udf("shingles"))
        )
        doc_nodes = salted_join(
            candidates.select(ID, "digest"),
            shingle_sets.select("digest", "node"),
            ["digest"],
            ID,
        )
        edges = _build_similarity_edges(shingle_sets, threshold, materialize).union(
            doc_nodes.select(ID, "node")
        )
        components = connected_components(edges, materialize)
        labelled = profiles.join(
            components.withColumnRenamed("node", "key"), "key", "left"
        )
        columns = [ID, "n_shingles", coalesce("component_id", ID).alias("component_id")]
        if count_links:
            degrees = materialize(
                _compute_degrees(shingle_sets, candidates, components, threshold)
            )
            labelled = salted_join(
                labelled, degrees, ["digest"], "key", key_source=profiles
            )
            columns.append(zeroifnull("n_links").alias("n_links"))
        return keep(labelled.select(*columns))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each component from :func:`jaccard_components`, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    id_counts = (
        jaccard_components(docs, shingle_words, similarity)
        .groupBy(ID, "component_id")
        .count()
    )
    is_canonical = col(ID) == col("component_id")
    has_duplicate_id = col("count") > 1

    def filter_docs(condition: Column, how: str) -> DataFrame:
        keys = keep(id_counts.filter(condition).select(col(ID).alias("key")))
        return docs.join(keys, id_join_key() == keys["key"], how)

    unique_docs = filter_docs(~is_canonical | has_duplicate_id, "left_anti")
    if id_counts.filter(is_canonical & has_duplicate_id).isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_docs(is_canonical & has_duplicate_id, "left_semi").dropDuplicates(
            [ID, TEXT]
        )
    )

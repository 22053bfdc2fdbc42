"""Clusters documents into coarse topics by term frequency, for mixing a corpus that has no topic column.

Each document's term-frequency vector is materialized once. The per-language mean is subtracted so that clusters
do not simply reflect language. Spherical k-means then runs over all rows, with each task emitting one partial sum
per topic per iteration.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tierwise.llm.corpus import row_hash, text_bytes, join_results
from tierwise.llm.hashing import word_hashes
from tierwise.llm.runtime import make_batched_udf, keep, workspace
from tierwise.operators.joins import KeyedTable

LANGUAGE_COL = "lang"
ROWS_PER_TASK = 25_000

_NUM_FEATURES = 256
_N_ITERATIONS = 20
# Vectors are stored in fixed point so that sums are exact and independent of partitioning.
_FIXED_POINT_SCALE = 2**24


def _vectorize_text(text: bytes) -> tuple[bytes, int]:
    """Return a feature-hashed vector of square-rooted relative term frequencies, and the word count."""
    words = text.lower().split()
    feature_indices = (word_hashes(words) % _NUM_FEATURES).astype(np.int64)
    sqrt_frequencies = np.sqrt(
        np.bincount(feature_indices, minlength=_NUM_FEATURES) / max(len(words), 1)
    )
    return np.rint(sqrt_frequencies * _FIXED_POINT_SCALE).astype(
        np.int32
    ).tobytes(), len(words)


def _unpack_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["usage"].to_pylist()), np.int32).reshape(
        -1, _NUM_FEATURES
    )


def _hash_language() -> Column:
    return xxhash64(col(LANGUAGE_COL).cast("string"))


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language_hashes = batch["language"].to_numpy()
        order = np.argsort(language_hashes)
        languages, group_starts, counts = np.unique(
            language_hashes[order], return_index=True, return_counts=True
        )
        sums = np.add.reduceat(
            _unpack_vectors(batch)[order], group_starts, dtype=np.int64
        )
        yield pa.record_batch(
            {"language": languages, "n_rows": counts, "sums": list(sums)}
        )


def _compute_language_means(features: DataFrame) -> KeyedTable:
    means = (
        features.mapInArrow(
            _sum_by_language, "language long, n_rows long, sums array<long>"
        )
        .select("language", "n_rows", posexplode("sums").alias("slot", "total"))
        .groupBy("language", "slot")
        .agg(F.round(F.sum("total") / F.sum("n_rows")).cast("int").alias("mean"))
        .groupBy("language")
        .agg(sort_array(collect_list(struct("slot", "mean")))["mean"].alias("mean"))
    )
    return KeyedTable.build(means, ["language"])


def _centre_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        centred = _unpack_vectors(batch) - batch["mean"].flatten().to_numpy().reshape(
            -1, _NUM_FEATURES
        )
        packed = pa.array([vector.tobytes() for vector in centred], pa.binary())
        yield pa.record_batch(
            {"key": batch["key"], "n_words": batch["n_words"], "usage": packed}
        )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T).argmax(axis=1).astype(np.int32)


def _sum_by_topic(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray | None, n_topics: int
) -> Iterator[pa.RecordBatch]:
    """Sum one partition's vectors by topic. If there are no centroids yet, rows are assigned to topics by key."""
    sums = np.zeros((n_topics, _NUM_FEATURES), np.int64)
    for batch in batches:
        vectors = _unpack_vectors(batch)
        topics = (
            batch["key"].to_numpy() % n_topics
            if centroids is None
            else _find_nearest_centroids(vectors, centroids)
        )
        for topic in np.unique(topics):
            sums[topic] += vectors[topics == topic].sum(axis=0, dtype=np.int64)
    yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})


def _fit_centroids(centred: DataFrame, n_topics: int) -> np.ndarray:
    centroids = None
    for _ in range(_N_ITERATIONS):
        sum_partition = partial(_sum_by_topic, centroids=centroids, n_topics=n_topics)
        totals = (
            centred.mapInArrow(sum_partition, "place long, total long")
            .groupBy("place")
            .sum("total")
            .coalesce(1)
        )
        sums = np.array(
            [total for _, total in sorted(totals.collect())], float
        ).reshape(n_topics, _NUM_FEATURES)
        previous = centroids
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        if np.array_equal(previous, centroids):
            break
    return centroids


def _assign_topics(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        topics = _find_nearest_centroids(_unpack_vectors(batch), centroids)
        yield pa.record_batch(
            {"key": batch["key"], "topic": topics, "n_words": batch["n_words"]}
        )


def with_topics(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add a zero-based ``topic`` and ``n_words``, computed from each document's full text.

    Means and centroids are fitted on all rows. Null text has zero words, and a null language forms its own group.
    Other columns are preserved unless they share a name with an output column. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    join_key = xxhash64(row_hash(), _hash_language())
    text_features = make_batched_udf(
        spark, _vectorize_text, "usage binary, n_words long"
    )(text_bytes())
    with workspace(spark) as materialize:
        vectorized = docs.select(
            join_key.alias("key"),
            _hash_language().alias("language"),
            text_features.alias("own"),
        )
        features = materialize(vectorized.select("key", "language", "own.*"))
        if not (n_tasks := math.ceil(features.count() / ROWS_PER_TASK)):
            return docs.withColumns({"topic": lit(0), "n_words": lit(0).cast("long")})
        features = features.coalesce(n_tasks)
        with_means = _compute_language_means(features).attach(features, "key")
        centred = materialize(
            with_means.mapInArrow(
                _centre_vectors, "key long, n_words long, usage binary"
            )
        ).coalesce(n_tasks)
        assign = partial(_assign_topics, centroids=_fit_centroids(centred, n_topics))
        topics = keep(
            centred.mapInArrow(
                assign, "key long, topic int, n_words long"
            ).dropDuplicates(["key"])
        )
    return join_results(docs, join_key, topics, lambda result: result.dropFields("key"))

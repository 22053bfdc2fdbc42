"""Deduplicates passages using Rabin-Karp hashes of sliding word windows.

1. Hash every window and count the hashes with Spark (see :mod:`tierwise.llm.repeats`).
2. Merge windows with duplicate hashes into candidate segments. Among identical segments, only the earliest can contain
   a first occurrence, so a copied document or common line is reduced to one row instead of one per window and copy.
3. Compute a 128-bit fingerprint for each window in those segments, and aggregate to find its first occurrence.
4. Treat all other occurrences as duplicates and merge them into maximal intervals. Windows are never used as a
   join key, so a passage can appear in any number of documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct, when

from tierwise.llm.corpus import ID, TEXT, text_bytes
from tierwise.llm.hashing import rolling_hashes, word_hashes
from tierwise.llm.ranges import (
    coverage_mask,
    find_covered_runs,
    pack_range,
    remove_ranges,
)
from tierwise.llm.repeats import (
    find_candidate_ranges,
    join_candidate_texts,
    join_dedup_results,
)
from tierwise.llm.runtime import make_batched_udf, workspace

_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
_WINDOW_SCHEMA = f"{ID} long, version long, start long, high long, low long"
_REMOVAL_RESULT_SCHEMA = "kept binary, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def _hash_word_windows(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = rolling_hashes(word_hashes(text.split()), window)
    return hashes, np.arange(len(hashes) + 1)


def _extract_candidate_segments(
    text: bytes, suspects: list[int], window: int
) -> list[tuple[int, bytes]]:
    """Return the start offset and single-spaced text of each maximal run of candidate windows."""
    words = text.split()
    runs = np.column_stack(
        find_covered_runs(coverage_mask(suspects, len(words) - window + 1))
    )
    return [
        (start, b" ".join(words[start : end + window - 1]))
        for start, end in runs.tolist()
    ]


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment window. Each batch is hashed as one text, skipping windows that cross segments."""
    for batch in batches:
        segments = batch["words"].to_pylist()
        n_words = np.array([segment.count(b" ") + 1 for segment in segments], np.int64)
        segment_indices = np.repeat(np.arange(len(segments)), n_words - window + 1)
        offsets, words = (
            np.arange(len(segment_indices)) + segment_indices * (window - 1),
            b" ".join(segments).split(),
        )
        starts = (
            offsets
            + (batch["start"].to_numpy() - np.cumsum(n_words) + n_words)[
                segment_indices
            ]
        )
        hash_halves = (
            rolling_hashes(word_hashes(words, seed), window)[offsets].view(np.int64)
            for seed in (1, 2)
        )
        columns = [
            batch[ID].take(segment_indices),
            batch["version"].take(segment_indices),
            starts,
            *hash_halves,
        ]
        yield pa.record_batch(columns, [ID, "version", "start", "high", "low"])


def _get_first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(ID, "version", "start")).alias("first"))
        .select(*keys, "first.*")
    )


def _remove_duplicate_ranges(
    text: bytes, suspects: list[int] | None, originals: list[int] | None, window: int
) -> tuple:
    n_words = len(text.split())
    if not suspects:
        return text, n_words, 0, []
    n_windows = n_words - window + 1
    starts, ends = find_covered_runs(
        coverage_mask(suspects, n_windows) & ~coverage_mask(originals, n_windows),
        window,
    )
    offsets = np.append(
        find_covered_runs(_IS_WORD_BYTE.take(np.frombuffer(text, np.uint8)))[0],
        len(text),
    )
    intervals = list(zip(starts.tolist(), ends.tolist(), strict=True))
    return (
        remove_ranges(text, offsets[starts], offsets[ends]),
        n_words,
        int((ends - starts).sum()),
        intervals,
    )


def remove_repeated_windows(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` consecutive words that also occurs earlier.

    Words are split on ASCII whitespace and compared exactly. Earlier means in a document with a smaller id, or
    at a smaller offset in the same document. Windows are matched against the input text, before any removal.

    Each word is removed from ``text`` along with its trailing whitespace; null texts stay null. ``n_words`` is the
    input word count, ``n_removed`` the removed word count, and ``removed`` the maximal intervals, as word offsets.

    Texts shorter than a window and rows with a null id are unchanged and cause no removals. Duplicate rows count as
    one document and get the same result. Different texts that share an id are ordered by text hash. Other columns
    are preserved unless their name collides with an output column. Empty input returns an empty result.
    """
    if window_words < 1:
        raise ValueError("A window must have at least one word.")
    spark = docs.sparkSession
    segments_udf = make_batched_udf(
        spark,
        partial(_extract_candidate_segments, window=window_words),
        "array<struct<start: long, words: binary>>",
    )
    dedup_udf = make_batched_udf(
        spark,
        partial(_remove_duplicate_ranges, window=window_words),
        _REMOVAL_RESULT_SCHEMA,
    )

    def build_result(suspects: Column, originals: Column) -> Column:
        result = dedup_udf(text_bytes(), suspects, originals)
        text = when(col(TEXT).isNotNull(), result["kept"].cast("string"))
        return result.withField(TEXT, text).dropFields("kept")

    with workspace(spark) as materialize:
        suspects = materialize(
            find_candidate_ranges(
                docs, partial(_hash_word_windows, window=window_words)
            )
        )
        segments = join_candidate_texts(docs, suspects).select(
            ID, "version", inline(segments_udf(TEXT, "suspects"))
        )
        distinct_segments = materialize(_get_first_occurrences(segments, "words"))
        windows = distinct_segments.mapInArrow(
            partial(_fingerprint_windows, window=window_words), _WINDOW_SCHEMA
        )
        start = col("start")
        originals = _get_first_occurrences(windows, "high", "low").withColumn(
            "range", pack_range(start, start + 1)
        )
        return join_dedup_results(docs, suspects, originals, build_result)

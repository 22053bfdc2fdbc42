"""Exact substring deduplication: uses suffix arrays to remove byte strings that occur in an earlier document.

All occurrences of a string are adjacent in a suffix array. A corpus-wide array is not required, as long as
suffixes with the same prefix are sorted by the same task.

1. A suffix's *anchor* is its minimizer: the minimum n-gram hash within its first ``min_bytes``. Suffixes that
   share those bytes have the same anchor, so suffixes whose anchor occurs in no other document are skipped.
2. The remaining candidates form spans of text, which are split into one *fragment* per anchor. Spans and then
   fragments are deduplicated, keeping the earliest document's copy, so the job scales to any number of duplicates.
3. Fragments are hash-partitioned by anchor into fixed-size shards. A skewed anchor that would overflow a shard,
   such as one at the boundary of a very common line, is partitioned by individual suffix instead.
4. Each shard's suffix array is built blockwise (:mod:`tierwise.llm.suffix_array`). Among adjacent suffixes with the
   same prefix, those in the earliest document are first occurrences. All other candidates are duplicates.

Hashes are only used for routing; every removal is based on an exact byte comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tierwise.functions.columns import sum_or_zero
from tierwise.llm.corpus import ID, TEXT, doc_id, text_bytes, version
from tierwise.llm.hashing import mark_run_starts, rolling_hashes, rolling_min
from tierwise.llm.ranges import (
    find_covered_runs,
    pack_range,
    unpack_range,
    subtract_ranges,
    remove_ranges,
)
from tierwise.llm.repeats import (
    find_candidate_ranges,
    join_candidate_texts,
    join_dedup_results,
)
from tierwise.llm.runtime import (
    Materializer,
    make_batched_udf,
    get_shuffle_partitions,
    workspace,
)
from tierwise.llm.suffix_array import SuffixSorter
from tierwise.operators.joins import KeyedTable

SHARD_BYTES = 2 * 2**20
ANCHOR_BYTES = SHARD_BYTES // 2

# Long texts are hashed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**15
# Fragments use about 40 times the memory of their source text, so batches are processed in slices.
_SLICE_BYTES = 2**19
_FRAGMENT_SCHEMA = (
    f"{ID} long, version long, anchor long, bytes binary, starts array<int>"
)
_DEDUP_RESULT_SCHEMA = "kept binary, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>"


def _find_anchor_runs(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of consecutive suffixes with the same anchor and return the anchors and run boundaries."""
    n_suffixes = max(len(text) - min_bytes + 1, 0)
    ngram_size = min_bytes * 9 // 16
    byte_values = np.frombuffer(text, np.uint8)
    anchors, bounds = [np.zeros(0, np.uint64)], []
    for offset in range(0, n_suffixes, _CHUNK_SIZE):
        chunk = byte_values[offset : offset + _CHUNK_SIZE + min_bytes - 1].astype(
            np.uint64
        )
        min_hashes = rolling_min(
            rolling_hashes(chunk, ngram_size), min_bytes - ngram_size + 1
        )
        run_starts = np.flatnonzero(mark_run_starts(min_hashes))
        anchors.append(min_hashes[run_starts])
        bounds.append(run_starts + offset)
    return np.concatenate(anchors), np.concatenate([*bounds, [n_suffixes]])


def _find_candidate_suffixes(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Find suffixes whose anchor also occurs under another id, plus all suffixes of ids with multiple texts."""
    full_range = array(pack_range(lit(0), lit(2**31 - 1 - min_bytes)))
    versions = docs.groupBy(doc_id().alias(ID)).agg(
        (F.min(version()) != F.max(version())).alias("has_several")
    )
    return (
        find_candidate_ranges(
            docs, partial(_find_anchor_runs, min_bytes=min_bytes), across_ids=True
        )
        .union(
            versions.filter(col("has_several") & col(ID).isNotNull()).select(
                ID, full_range
            )
        )
        .groupBy(ID)
        .agg(flatten(collect_list("suspects")).alias("suspects"))
    )


def _keep_earliest_document(df: DataFrame, *keys: str) -> DataFrame:
    earliest = F.min(struct(ID, "version", "starts")).alias("earliest")
    return df.groupBy(*keys).agg(earliest).select(*keys, "earliest.*")


def _deduplicate_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Keep each candidate span only in its earliest document and collect the spans per document as ``stretches``."""
    start, end = unpack_range(col("range"))
    spans = (
        texts.select(ID, "version", TEXT, explode("suspects").alias("range"))
        .groupBy(
            ID,
            "version",
            substring(TEXT, start + 1, end - start + min_bytes - 1).alias("bytes"),
        )
        .agg(collect_set(start).alias("starts"))
    )
    unique_spans = _keep_earliest_document(spans, "bytes").filter(
        length("bytes") >= min_bytes
    )
    return unique_spans.groupBy(ID, "version").agg(
        collect_list(struct("bytes", "starts")).alias("stretches")
    )


def _split_at_anchors(stretches: list[bytes], min_bytes: int) -> pa.Table:
    """Split spans into fragments with their ``anchor``, ``bytes``, span index (``stretch``) and ``offset`` in it."""
    buffer = b"".join(stretches)
    lengths = np.fromiter(map(len, stretches), np.int64)
    span_ends = np.cumsum(lengths)
    anchors, bounds = _find_anchor_runs(buffer, min_bytes)
    starts = np.sort(np.append(bounds[:-1], span_ends - lengths))
    starts = starts[
        mark_run_starts(starts)
        & (starts + min_bytes <= span_ends[np.searchsorted(span_ends, starts, "right")])
    ]
    span_ids = np.searchsorted(span_ends, starts, "right")
    run_ids = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(bounds[run_ids + 1] + min_bytes - 1, span_ends[span_ids])
    fragments = pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
    offsets = (starts - (span_ends - lengths)[span_ids]).astype(np.int32)
    return pa.table(
        {
            "anchor": anchors[run_ids].view(np.int64),
            "bytes": fragments,
            "stretch": span_ids,
            "offset": offsets,
        }
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_rows = 1 + len(batch) * _SLICE_BYTES // (1 + batch.nbytes)
        yield from (
            batch.slice(offset, n_rows) for offset in range(0, len(batch), n_rows)
        )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct fragments of each document's spans, with all their start offsets in the document."""
    for batch in _slice_batches(batches):
        spans = batch["stretches"].flatten()
        fragments = _split_at_anchors(spans.field("bytes").to_pylist(), min_bytes)
        span_starts = spans.field("starts").take(fragments["stretch"].to_numpy())
        fragments = fragments.take(span_starts.value_parent_indices())
        row_indices = (
            batch["stretches"]
            .value_parent_indices()
            .take(fragments["stretch"].to_numpy())
        )
        keys = {name: batch[name].take(row_indices) for name in (ID, "version")}
        keys |= {name: fragments[name] for name in ("anchor", "bytes")}
        occurrences = pa.table(
            keys
            | {
                "start": span_starts.flatten().to_numpy()
                + fragments["offset"].to_numpy()
            }
        )
        grouped = occurrences.group_by(list(keys), use_threads=False).aggregate(
            [("start", "list")]
        )
        yield from grouped.select([*keys, "start_list"]).rename_columns(
            [*keys, "starts"]
        ).to_batches()


def _split_skewed_anchors(
    fragments: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Split the fragments of skewed anchors into one per suffix, re-keyed by a hash of its first ``min_bytes``."""
    anchor_sizes = fragments.groupBy("anchor").agg(F.sum(length("bytes")).alias("load"))
    flagged = KeyedTable.build(
        anchor_sizes.filter(col("load") > ANCHOR_BYTES), ["anchor"]
    ).attach(fragments, "bytes")
    offset = col("offset")
    suffix_fragments = (
        flagged.filter(col("load").isNotNull())
        .withColumn("offset", explode(sequence(lit(0), length("bytes") - min_bytes)))
        .groupBy(
            substring("bytes", offset + 1, min_bytes).alias("bytes"), ID, "version"
        )
        .agg(
            flatten(
                collect_list(transform("starts", lambda start: start + offset))
            ).alias("starts")
        )
        .withColumn("anchor", xxhash64("bytes"))
    )
    non_skewed = flagged.filter(col("load").isNull()).drop("load")
    return non_skewed.unionByName(
        materialize(_keep_earliest_document(suffix_fragments, "anchor", "bytes"))
    )


def _find_shard_first_occurrences(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return runs of suffixes with no match in an earlier document, as ``[first, last)`` offsets in each fragment."""
    shard = shard.sort_by([(ID, "ascending"), ("version", "ascending")])
    doc_ranks = np.cumsum(
        mark_run_starts(shard[ID].to_numpy())
        | mark_run_starts(shard["version"].to_numpy())
    )
    fragments = shard["bytes"].to_pylist()
    lengths = np.fromiter(map(len, fragments), np.int64)
    ends = np.cumsum(lengths)
    fragment_ids = np.repeat(np.arange(len(fragments), dtype=np.int32), lengths)

    sorter = SuffixSorter(b"".join(fragments))
    skipped_bytes = np.repeat(
        np.arange(len(fragments)) * (min_bytes - 1), lengths - min_bytes + 1
    )
    suffixes = np.concatenate(
        list(sorter.sorted_buckets(np.arange(len(skipped_bytes)) + skipped_bytes))
    )
    is_group_start = np.append(
        True, sorter.compare_prefixes(suffixes[:-1], suffixes[1:], min_bytes) != 0
    )
    suffix_doc_ranks = doc_ranks[fragment_ids[suffixes]]
    min_doc_ranks = np.minimum.reduceat(
        suffix_doc_ranks, np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start) - 1]

    is_first_occurrence = np.zeros(len(fragment_ids), bool)
    is_first_occurrence[suffixes[suffix_doc_ranks == min_doc_ranks]] = True
    run_starts, run_ends = find_covered_runs(is_first_occurrence)
    offsets = (ends - lengths)[fragment_ids[run_starts]]
    runs = shard.select([ID, "version", "starts"]).take(fragment_ids[run_starts])
    return runs.append_column("first", pa.array(run_starts - offsets)).append_column(
        "last", pa.array(run_ends - offsets)
    )


def _find_first_occurrences(fragments: DataFrame, min_bytes: int) -> DataFrame:
    n_bytes = fragments.agg(sum_or_zero(length("bytes"))).first()[0]
    n_shards = max(
        math.ceil(n_bytes / SHARD_BYTES),
        8 * get_shuffle_partitions(fragments.sparkSession),
    )
    start = col("start")
    return (
        fragments.withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
        .drop("anchor")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_first_occurrences(shard, min_bytes),
            f"{ID} long, version long, starts array<int>, first long, last long",
        )
        .withColumn("start", explode("starts"))
        .withColumn("range", pack_range(start + col("first"), start + col("last")))
    )


def _remove_duplicate_spans(
    text: bytes, suspects: list[int] | None, originals: list[int] | None, min_bytes: int
) -> tuple:
    if not (
        spans := subtract_ranges(
            suspects or (), originals or (), len(text) - min_bytes + 1, min_bytes
        )
    ):
        return text, len(text), 0, []
    starts, ends = zip(*spans, strict=True)
    return remove_ranges(text, starts, ends), len(text), sum(ends) - sum(starts), spans


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches may overlap but never cross document boundaries. They are found in the original input, not in the
    text left after removal. Duplicates within a single document are kept.

    ``kept`` holds the remaining bytes and ``text`` holds them decoded, with partially removed characters
    replaced by U+FFFD; null text stays null. ``n_bytes`` is the input size, ``n_removed`` is the number of bytes
    removed, and ``removed`` lists the merged byte ranges.

    Texts shorter than ``min_bytes`` and rows with a null id are unchanged and cause no removals. Duplicate rows
    count as one document and get the same result. Different texts with the same id are ordered by text hash.
    Other columns are preserved unless they share a name with an output column. Empty input gives an empty result.
    """
    if min_bytes < 2:
        raise ValueError("A match must have at least two bytes.")
    spark = docs.sparkSession
    dedup_udf = make_batched_udf(
        spark,
        partial(_remove_duplicate_spans, min_bytes=min_bytes),
        _DEDUP_RESULT_SCHEMA,
    )

    def build_result(suspects: Column, originals: Column) -> Column:
        result = dedup_udf(text_bytes(), suspects, originals)
        text = when(
            col(TEXT).isNotNull(), make_valid_utf8(result["kept"].cast("string"))
        )
        return result.withField(TEXT, text)

    with workspace(spark) as materialize:
        candidates = materialize(_find_candidate_suffixes(docs, min_bytes))
        spans = materialize(
            _deduplicate_spans(join_candidate_texts(docs, candidates), min_bytes)
        )
        fragments = spans.mapInArrow(
            partial(_extract_fragments, min_bytes=min_bytes), _FRAGMENT_SCHEMA
        )
        balanced = _split_skewed_anchors(
            materialize(_keep_earliest_document(fragments, "anchor", "bytes")),
            min_bytes,
            materialize,
        )
        return join_dedup_results(
            docs, candidates, _find_first_occurrences(balanced, min_bytes), build_result
        )

"""Counts the hashes at every position in a corpus to find the few positions with a duplicate hash.

A corpus has roughly one hash per word, too many to shuffle as rows. They are shuffled to fixed-size buckets in
compressed blocks (``parcels``), at about six bytes per hash. Each hash is truncated to its bucket id plus 32 bits,
so the false positive rate is a few per ten thousand unique positions at any corpus size. There are no false
negatives, so callers only need to run an exact check on these candidates (``suspects``).

To avoid skew, each task flags duplicates locally and salts the keys of all but one entry per hash. Even a hot hash
covering a third of the corpus therefore reaches its bucket only once per map task. Flagged entries are then
shuffled by document id, also in blocks, and adjacent positions are merged into ranges.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    octet_length,
    struct,
    try_element_at,
)
from xxhash import xxh3_64_intdigest

from tierwise.functions.columns import sum_or_zero
from tierwise.llm.corpus import (
    ID,
    TEXT,
    doc_id,
    id_join_key,
    text_bytes,
    version,
    join_results,
)
from tierwise.llm.hashing import mix64, mark_run_starts
from tierwise.llm.runtime import keep, prepare_executors

# Maps a text to n hashes and n + 1 bounds: hash i covers the positions from bound i to bound i + 1.
Hasher = Callable[[bytes], tuple[np.ndarray, np.ndarray]]

TEXT_BYTES_PER_BUCKET = 4 * 2**20
ENTRIES_PER_SHUFFLE_BATCH = 2**19
# Larger bucket counts use a multi-stage shuffle, so that blocks stay large.
MAX_FAN_OUT = 2048

_ENTRY_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("repeated", "?"),
    ]
)
_SHUFFLE_BLOCK_SCHEMA = "destination long, parcel binary"


def _to_bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return mix64(hashes) % (n_buckets << 32)


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Byte-transpose and compress the entries, so the high bytes of ids and positions take almost no space."""
    return zstandard.compress(
        entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T.tobytes(), 1
    )


def _deserialize_entries(parcels: pa.Table) -> np.ndarray:
    """Decode the blocks in sorted order, so that partitioning is deterministic across task retries."""
    planes = (
        np.frombuffer(zstandard.decompress(block), np.uint8)
        for block in sorted(parcels["parcel"].to_pylist())
    )
    return np.frombuffer(
        bytearray().join(
            plane.reshape(_ENTRY_DTYPE.itemsize, -1).T.tobytes() for plane in planes
        ),
        _ENTRY_DTYPE,
    )


def _mark_duplicates(entries: np.ndarray, across_ids: bool) -> np.ndarray:
    """Flag entries with duplicate keys in place, and return the indices of all but one per key."""
    keys = entries["key"].copy()
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~mark_run_starts(keys[order]))
    if across_ids:
        doc_ids = entries["doc_id"]
        run_ids = np.cumsum(mark_run_starts(keys[order[duplicates]]))
        duplicates = duplicates[
            np.isin(
                run_ids,
                run_ids[doc_ids[order[duplicates]] != doc_ids[order[duplicates - 1]]],
            )
        ]
    entries["repeated"][order[duplicates]] = entries["repeated"][
        order[duplicates - 1]
    ] = True
    return order[duplicates]


def _mark_and_scatter_duplicates(
    entries: np.ndarray, span: int, across_ids: bool
) -> np.ndarray:
    """Flag duplicates, and salt all but one entry per key across that key's range of ``span`` adjacent buckets."""
    duplicates = _mark_duplicates(entries, across_ids)
    keys = entries["key"][duplicates]
    entries["key"][duplicates] = (
        keys
        - keys % (span << 32)
        + _to_bucket_keys(keys + duplicates.astype(np.uint64), span)
    )
    return entries


def _partition_entries(entries: np.ndarray, span: int, fan_out: int) -> pa.Table:
    """Partition entries from a range of ``span`` adjacent buckets into ``fan_out`` subranges."""
    width = span // fan_out
    subranges = (entries["key"] >> 32) // width
    order = np.argsort((subranges % fan_out).astype(np.uint16), kind="stable")
    offsets = np.flatnonzero(mark_run_starts(subranges[order]))
    blocks = [
        _serialize_entries(part) for part in np.split(entries.take(order), offsets)[1:]
    ]
    # A subrange has one task per bucket, and any of those tasks can process a given block.
    destinations = [
        subrange * width + xxh3_64_intdigest(block) % width
        for subrange, block in zip(
            subranges[order[offsets]].tolist(), blocks, strict=True
        )
    ]
    return pa.table(
        {
            "destination": pa.array(destinations, pa.int64()),
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def _iter_entry_batches(
    batches: Iterator[pa.RecordBatch], hasher: Hasher, n_buckets: int
) -> Iterator[np.ndarray]:
    rows = (
        row
        for batch in batches
        for row in zip(batch[ID].to_pylist(), batch[TEXT].to_pylist(), strict=True)
    )
    buffer = bytearray()
    for (document_id, text), _ in groupby(rows):
        hashes, bounds = hasher(text)
        entries = np.zeros(len(hashes), _ENTRY_DTYPE)
        entries["key"], entries["doc_id"] = (
            _to_bucket_keys(hashes, n_buckets),
            document_id,
        )
        entries["start"], entries["length"] = bounds[:-1], bounds[1:] - bounds[:-1]
        buffer += entries.tobytes()
        if len(buffer) >= ENTRIES_PER_SHUFFLE_BATCH * _ENTRY_DTYPE.itemsize:
            yield np.frombuffer(buffer, _ENTRY_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, _ENTRY_DTYPE)


def _rekey_duplicates_by_document(
    entries: np.ndarray, n_buckets: int, across_ids: bool
) -> np.ndarray:
    """Return the duplicate entries of a complete bucket, rekeyed by document id."""
    _mark_duplicates(entries, across_ids)
    duplicates = entries[entries["repeated"]]
    duplicates["key"] = mix64(duplicates["doc_id"].view(np.uint64)) % n_buckets << 32
    return duplicates


def _merge_ranges(parcels: pa.Table) -> pa.Table:
    entries = _deserialize_entries(parcels)
    entries = entries.take(np.lexsort([entries["start"], entries["doc_id"]]))
    doc_ids = entries["doc_id"]
    starts = entries["start"].astype(np.int64)
    ends = starts + entries["length"]
    is_range_start = mark_run_starts(doc_ids) | (starts != np.roll(ends, 1))
    doc_ids = doc_ids[is_range_start]
    ranges = starts[is_range_start] << 32 | ends[np.roll(is_range_start, -1)]
    offsets = np.flatnonzero(mark_run_starts(doc_ids))
    return pa.table(
        {
            ID: doc_ids[offsets],
            "suspects": pa.ListArray.from_arrays(
                np.append(offsets, len(ranges)), ranges
            ),
        }
    )


def _reshuffle(
    parcels: DataFrame,
    transform: Callable[[np.ndarray, int], np.ndarray],
    span: int,
    fan_out: int,
) -> DataFrame:
    return parcels.groupBy("destination").applyInArrow(
        lambda blocks: _partition_entries(
            transform(_deserialize_entries(blocks), span), span, fan_out
        ),
        _SHUFFLE_BLOCK_SCHEMA,
    )


def find_candidate_ranges(
    docs: DataFrame, hasher: Hasher, across_ids: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``suspects``, the packed ranges whose hash may be duplicated, for each id that has any.

    With ``across_ids``, a hash only counts as a duplicate if it occurs under at least two distinct ids.
    """
    prepare_executors(docs.sparkSession)
    texts = docs.select(doc_id().alias(ID), text_bytes().alias(TEXT)).filter(
        col(ID).isNotNull()
    )
    min_buckets = max(
        2, texts.agg(sum_or_zero(octet_length(TEXT))).first()[0] / TEXT_BYTES_PER_BUCKET
    )
    n_shuffles = math.ceil(math.log(min_buckets, MAX_FAN_OUT))
    fan_out = math.ceil(min_buckets ** (1 / n_shuffles))
    n_buckets, *stage_spans = (fan_out**level for level in range(n_shuffles, 0, -1))

    def build_initial_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in _iter_entry_batches(batches, hasher, n_buckets):
            yield from _partition_entries(
                _mark_and_scatter_duplicates(entries, n_buckets, across_ids),
                n_buckets,
                fan_out,
            ).to_batches()

    # Sort so that a retried task produces the same shuffle blocks regardless of input row order.
    blocks = texts.sortWithinPartitions(ID, TEXT).mapInArrow(
        build_initial_blocks, _SHUFFLE_BLOCK_SCHEMA
    )
    for span in stage_spans:
        blocks = _reshuffle(
            blocks,
            partial(_mark_and_scatter_duplicates, across_ids=across_ids),
            span,
            fan_out,
        )
    blocks = _reshuffle(
        blocks,
        partial(_rekey_duplicates_by_document, across_ids=across_ids),
        n_buckets,
        fan_out,
    )
    for span in stage_spans:
        blocks = _reshuffle(blocks, lambda entries, _: entries, span, fan_out)
    return blocks.groupBy("destination").applyInArrow(
        _merge_ranges, f"{ID} long, suspects array<long>"
    )


def join_candidate_texts(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``version``, UTF-8 ``text`` and ``suspects`` for documents with candidate ranges."""
    return docs.select(
        doc_id().alias(ID), version().alias("version"), text_bytes().alias(TEXT)
    ).join(suspects, ID)


def join_dedup_results(
    docs: DataFrame,
    suspects: DataFrame,
    originals: DataFrame,
    build_result: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the fields of ``build_result(suspects, originals)``; each argument is a document's packed ranges or null.

    ``originals`` holds the ``doc_id``, ``version`` and ``range`` of candidates confirmed as first occurrences.
    """
    originals_by_id = (
        originals.groupBy(ID, "version")
        .agg(collect_list("range").alias("ranges"))
        .groupBy(ID)
        .agg(
            map_from_entries(collect_list(struct("version", "ranges"))).alias(
                "originals"
            )
        )
    )
    ranges_by_id = keep(
        suspects.join(originals_by_id, ID, "left").withColumnRenamed(ID, "key")
    )
    return join_results(
        docs,
        id_join_key(),
        ranges_by_id,
        lambda row: build_result(
            row["suspects"], try_element_at(row["originals"], version())
        ),
    )

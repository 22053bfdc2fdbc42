from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_edited_text,
    preserves_extra_columns,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm import suffix_dedup
from tierwise.llm.ranges import coverage_mask, find_covered_runs, subtract_ranges
from tierwise.llm.suffix_array import COVER, PERIOD, SuffixSorter
from tierwise.llm.suffix_dedup import remove_repeated_bytes

BYTE_FRAGMENTS = [b"\0", b"a", b"ab", b"\xff\0a"]
PACKED_RANGES = st.lists(
    st.builds(
        lambda start, size: start << 32 | start + size,
        st.integers(0, 60),
        st.integers(1, 20),
    )
)
LINE = generate_text(1, 20)
FIFTY_BYTE_TEXT = "".join(f"{i:02d}" for i in range(25))
ROWS = [
    (-1, f"<{FIFTY_BYTE_TEXT}> {LINE} and again {LINE}"),
    (2, f"({FIFTY_BYTE_TEXT})"),
    (3, f"({FIFTY_BYTE_TEXT[:49]})"),
    (4, FIFTY_BYTE_TEXT[:25]),
    (5, FIFTY_BYTE_TEXT[25:]),
    (6, f"{generate_text(6, 12)}é"),
    (7, f"{generate_text(6, 12)}è"),
    (10, generate_text(10, 100)),
    (11, generate_edited_text(10, 100, 3, 40, 44)),
    (2**62, generate_text(906, 40_000)[30_000:36_000]),
    *(
        (100 + i, f"{generate_text(i % 20 + 100, 9)}\n{LINE}\n{i}{LINE}")
        for i in range(30)
    ),
    *EDGE_CASE_ROWS,
]


def by_brute_force(rows, min_length):
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        encoded = (text or "").encode()
        ngrams = [
            encoded[start : start + min_length]
            for start in range(len(encoded) - min_length + 1)
        ]
        removed_by_doc[doc_id] = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(min_length)
        }
        seen.update(ngrams)
    for doc_id, text in rows:
        encoded, removed = (text or "").encode(), removed_by_doc.get(doc_id, set())
        kept_bytes = bytes(
            byte for pos, byte in enumerate(encoded) if pos not in removed
        )
        yield doc_id, len(encoded), len(removed), sum(
            pos - 1 not in removed for pos in removed
        ), kept_bytes


def iter_suffixes(fragment):
    for offset in range(len(fragment["bytes"]) - 49):
        yield from (
            (
                fragment["doc_id"],
                start + offset,
                fragment["bytes"][offset : offset + 50],
            )
            for start in fragment["starts"]
        )


@pytest.mark.parametrize("anchor_bytes", [suffix_dedup.ANCHOR_BYTES, 150])
def test_dedup_matches_brute_force(table, monkeypatch, anchor_bytes):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_BYTES", anchor_bytes)
    deduped_rows = remove_repeated_bytes(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, ROWS).repartition(3))
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, row.n_removed, len(row.removed), bytes(row.kept))
        for row in deduped_rows
    )
    assert actual == Counter(by_brute_force(ROWS, 50))
    assert preserves_extra_columns(deduped_rows)
    texts_by_id = {row.doc_id: row.text for row in deduped_rows}
    assert (texts_by_id[2], texts_by_id[7], texts_by_id[900]) == ("()", "�", None)


def test_duplicate_doc_ids_keep_one_copy_of_shared_substring(table):
    deduped_rows = remove_repeated_bytes(
        table(DOCUMENT_SCHEMA, [(1, "abcdefg!"), (1, "??abcdefg")]), 5
    ).collect()
    assert sorted(row.n_removed for row in deduped_rows) == [0, 7]


def test_empty_table(table):
    assert remove_repeated_bytes(table(DOCUMENT_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("slice_bytes", [1, 2000, 10**9])
def test_fragments_contain_each_suffix_once_for_any_slice_size(
    monkeypatch, slice_bytes
):
    monkeypatch.setattr(suffix_dedup, "_SLICE_BYTES", slice_bytes)
    rows, expected = [], Counter()
    for doc_id in range(9):
        starts_by_span = {
            FIFTY_BYTE_TEXT.encode(): [0, 100],
            b"ab" * 80: [200],
            generate_text(doc_id, 30 + doc_id).encode(): [1000 + doc_id],
        }
        spans = [
            {"bytes": span_bytes, "starts": starts}
            for span_bytes, starts in starts_by_span.items()
        ]
        rows.append({"doc_id": doc_id, "version": 0, "stretches": spans})
        expected.update(
            suffix
            for span in spans
            for suffix in iter_suffixes(span | {"doc_id": doc_id})
        )
    fragments = pa.Table.from_batches(
        suffix_dedup._extract_fragments([pa.RecordBatch.from_pylist(rows)], 50)
    ).to_pylist()
    assert (
        Counter(suffix for fragment in fragments for suffix in iter_suffixes(fragment))
        == expected
    )


@given(PACKED_RANGES, PACKED_RANGES, st.integers(-5, 90), st.integers(1, 6))
def test_subtract_ranges_matches_mask_difference(
    ranges, excluded_ranges, length, window
):
    starts, ends = find_covered_runs(
        coverage_mask(ranges, length) & ~coverage_mask(excluded_ranges, length), window
    )
    assert subtract_ranges(ranges, excluded_ranges, length, window) == list(
        zip(starts, ends, strict=True)
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(BYTE_FRAGMENTS), st.integers(1, 90)), max_size=5
    ),
    st.data(),
)
def test_sorted_buckets_form_suffix_array_with_long_common_prefixes(repeats, data):
    text = b"".join(pattern * count for pattern, count in repeats)
    positions = np.arange(0, len(text), data.draw(st.integers(1, 3)))
    max_bucket_size = data.draw(st.integers(5, 200))
    buckets = list(SuffixSorter(text).sorted_buckets(positions, max_bucket_size))
    assert max(map(len, buckets)) <= max_bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        positions.tolist(), key=lambda start: text[start:]
    )

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    generate_edited_text,
    preserves_extra_columns,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm import repeats
from tierwise.llm.hashing import rolling_hashes
from tierwise.llm.substring_dedup import remove_repeated_windows

PASSAGE = generate_text(1, 30)
ROWS = [
    (5, f"{generate_text(5, 25)} {PASSAGE} {generate_text(6, 25)}"),
    (-3, f"{PASSAGE}\n{generate_text(7, 40)}"),
    (6, PASSAGE.replace(" ", " \t\n")),
    (7, PASSAGE.upper()),
    (8, f"{generate_text(8, 22)} between {generate_text(8, 22)}"),
    (9, generate_text(1, 19)),
    (10, generate_text(10, 100)),
    (11, generate_edited_text(10, 100, 19, 40, 61)),
    (2**62, generate_text(906, 40_000)[-500:]),
    *((100 + i, f"{generate_text(100 + i, 5)} {PASSAGE}") for i in range(30)),
    *EDGE_CASE_ROWS,
]


def brute_force_dedup(rows, window):
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words, removed_by_doc[doc_id] = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_by_doc[doc_id].update(range(start, start + window))
            seen.add(ngram)
    for doc_id, text in rows:
        words, removed = (text or "").encode().split(), removed_by_doc.get(doc_id, ())
        yield doc_id, len(words), len(removed), tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )


@pytest.mark.parametrize("in_several_shuffles", [False, True])
def test_dedup_matches_brute_force(table, monkeypatch, in_several_shuffles):
    if in_several_shuffles:
        monkeypatch.setattr(repeats, "TEXT_BYTES_PER_BUCKET", 20_000)
        monkeypatch.setattr(repeats, "MAX_FAN_OUT", 3)
    deduped_rows = remove_repeated_windows(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, ROWS).repartition(3))
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in deduped_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(ROWS, 20))
    assert preserves_extra_columns(deduped_rows)
    rows_by_id = {row.doc_id: row for row in deduped_rows}
    assert rows_by_id[11].removed == [(20, 40), (41, 61), (62, 100)]
    assert rows_by_id[-3].text == ROWS[1][1] and rows_by_id[900].text is None


def test_duplicate_doc_ids_keep_one_copy_of_shared_passage(table):
    docs_df = table(
        f"{DOCUMENT_SCHEMA}, n_removed string",
        [(1, "a b c x", "old"), (1, "y y a b c", "old")],
    )
    assert to_multiset(remove_repeated_windows(docs_df, 3).collect(), "n_removed") == {
        (0,): 1,
        (3,): 1,
    }


def test_empty_table(table):
    assert remove_repeated_windows(table(DOCUMENT_SCHEMA, [])).collect() == []


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 21))
def test_rolling_hashes_match_iff_windows_are_equal(values, window_size):
    hashes = rolling_hashes(np.array(values, np.uint64), window_size).tolist()
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    generate_edited_text,
    reference_components,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm import components, jaccard_join
from tierwise.llm.components import connected_components
from tierwise.llm.hashing import mix64
from tierwise.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tierwise.llm.parity_sketch import Threshold, block_keys, parity_sketch
from tierwise.llm.runtime import workspace
from tierwise.session import setting

ROWS = [
    # Pairs exactly at the thresholds: 18 of 20 three-word shingles and 16 of 20 five-word shingles shared.
    (1, generate_text(1, 22)),
    (2, generate_text(1, 20)),
    (3, generate_text(3, 24)),
    (4, generate_text(3, 20)),
    (5, "Two Words"),
    (6, "two\twords"),
    (7, "ÉA"),
    (8, "éa"),
    # A chain of increasingly long texts that crosses two size bands.
    *((60 - step, generate_text(9, 56 + 6 * step)) for step in range(14)),
    # Edited variants of one text, some above the similarity threshold and some below.
    *(
        (
            100 + i,
            generate_edited_text(100, 150, *Random(i).sample(range(150), 1 + i % 5)),
        )
        for i in range(60)
    ),
    *((200 + i, generate_text(200, 40)) for i in range(20)),
    *(
        (300 + i, f"{generate_text(300, 50)} {generate_text(301 + i, 30)}")
        for i in range(10)
    ),
    (950, generate_edited_text(906, 40_000, 5, 20_000)),
    *EDGE_CASE_ROWS,
]


def brute_force_components(rows, shingle_words, threshold_percent):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = []
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if (
            overlap := len(left_set & right_set)
        ) and 100 * overlap >= threshold_percent * (
            len(left_set) + len(right_set) - overlap
        ):
            edges.append((left_id, right_id))
    component_ids = reference_components(list(shingle_sets), edges)
    return Counter(
        (doc_id, len(shingles(text)), component_ids.get(doc_id))
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "width, percent, tile", [(3, 90, jaccard_join.TILE_SHINGLES), (5, 80, 800)]
)
def test_components_match_brute_force(table, monkeypatch, width, percent, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile)
    result = jaccard_components(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, ROWS)), width, percent / 100
    ).collect()
    assert to_multiset(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(ROWS, width, percent)


def test_link_counts_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 4000)
    rows = [
        *ROWS,
        (500, generate_text(1, 22)),
        (501, generate_text(1, 22).upper()),
        (501, generate_text(3, 24)),
        (502, dict(ROWS)[100]),
    ]

    def shingles(text):
        words = (text or "").encode().lower().split()
        return frozenset(
            tuple(words[start : start + 3])
            for start in range(max(len(words) - 2, bool(words)))
        )

    documents = {
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    }
    n_links = Counter()
    for left, right in combinations(documents, 2):
        if (overlap := len(left[1] & right[1])) and 10 * overlap >= 9 * (
            len(left[1]) + len(right[1]) - overlap
        ):
            n_links.update([left, right])
    result = jaccard_components(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)), 3, 0.9, count_links=True
    ).collect()
    assert to_multiset(result, "doc_id", "n_links") == Counter(
        (doc_id, n_links[doc_id, shingles(text)]) for doc_id, text in rows
    )


def test_keeps_one_document_per_cluster(table):
    rows = [
        (3, generate_text(1, 99)),
        (2, generate_edited_text(1, 99, 50)),
        (2, generate_edited_text(1, 99, 50)),
        (4, generate_text(4, 9)),
        (5, ""),
        (6, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(
            table(DOCUMENT_SCHEMA, [*rows, (None, generate_text(4, 9))])
        )
    ).collect()
    assert to_multiset(deduplicated, "doc_id") == {
        (2,): 1,
        (4,): 1,
        (5,): 1,
        (6,): 1,
        (None,): 1,
    }
    assert corpora.preserves_extra_columns(deduplicated)


def test_empty_table(table):
    assert drop_near_duplicates(table(DOCUMENT_SCHEMA, [])).collect() == []


@given(
    st.integers(1, 300),
    st.integers(0, 40),
    st.integers(0, 40),
    st.sampled_from([0.3, 0.8, 0.9, 1.0]),
)
def test_sketches_have_no_false_negatives(
    n_shared, n_left_only, n_right_only, similarity
):
    hashes = mix64(
        np.arange(1, n_left_only + n_shared + n_right_only + 1, dtype=np.uint64)
    )
    left = np.sort(hashes[: n_left_only + n_shared])
    right = np.sort(hashes[n_left_only:])
    threshold = Threshold.at(similarity)
    assert (
        np.bitwise_count(parity_sketch(left, 7) ^ parity_sketch(right, 7)).sum()
        <= n_left_only + n_right_only
    )
    assert threshold.holds(left, right) == (n_shared / len(hashes) >= similarity)
    if threshold.holds(left, right):
        band = max(set(threshold.bands(len(left))) & set(threshold.bands(len(right))))
        left_keys, right_keys = (
            block_keys(side, band, threshold.n_blocks(band)) for side in (left, right)
        )
        assert all(
            (left_keys == right_keys).sum() > threshold.n_spare(len(side), band)
            for side in (left, right)
        )


def test_connected_components_on_path_and_star_graphs(spark, table, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 10)
    path = Random(1).sample(range(100, 130), 30)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (5, 5),
        (7, 6),
        (6, 7),
    ]
    with workspace(spark) as checkpoint, setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        result = dict(
            connected_components(
                table("node long, parent long", edges), checkpoint
            ).collect()
        )
    expected = reference_components([node for edge in edges for node in edge], edges)
    assert result == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }

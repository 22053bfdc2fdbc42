import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    to_multiset,
    reference_components,
    with_conflicting_columns,
)
from tierwise.llm import embedding_dedup
from tierwise.llm.embedding_dedup import (
    embedding_components,
    find_candidate_pairs,
    quantise,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def clustered(n_vectors, n_dims):
    """Generate vectors around four centroids, with noise that puts many cosine similarities near 0.9."""
    rng = np.random.default_rng(n_dims)
    return rng.normal(size=(4, n_dims))[np.arange(n_vectors) % 4] + 0.33 * rng.normal(
        size=(n_vectors, n_dims)
    )


def cosine_similarity(left, right):
    return (
        np.dot(left, right) / (np.linalg.norm(left) * np.linalg.norm(right))
        if len(left) == len(right)
        else 0
    )


def test_components_and_link_counts_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 30)
    vectors = dict(enumerate(clustered(120, 16).tolist()))
    vectors |= {200 + i: vectors[7] for i in range(40)} | {
        -5: [3 * value for value in vectors[8]]
    }
    for vec_id, target_cosine in {300: 1.0, 301: 0.9 + 1e-12, 302: 0.9 - 1e-12}.items():
        vectors[vec_id] = [
            target_cosine,
            (-1) ** vec_id * math.sqrt(1 - target_cosine**2),
        ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 400),
        (3, vectors[3]),
        (None, vectors[3]),
    ]

    edges = [
        pair
        for pair in combinations(vectors, 2)
        if cosine_similarity(*map(vectors.get, pair)) >= 0.9
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_components(list(dict(rows)), edges)
    result = embedding_components(
        with_conflicting_columns(table(EMBEDDING_SCHEMA, rows))
    ).collect()
    assert (degrees[301], degrees[302]) == (1, 0)
    assert to_multiset(result, "vec_id", "n_links", "component_id", "kept") == Counter(
        (vec_id, degrees[vec_id], components[vec_id], components[vec_id] == vec_id)
        for vec_id, _ in rows
    )


def test_empty_table(table):
    assert embedding_components(table(EMBEDDING_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_candidates_include_all_similar_pairs_and_exclude_distant_pairs(width):
    vectors = clustered(300, width)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_candidate = np.zeros((300, 300), bool)
    for pairs in find_candidate_pairs(quantise(vectors), quantise(vectors), 0.9):
        is_candidate[pairs] = True
    assert is_candidate[unit_vectors @ unit_vectors.T >= 0.9].all()
    assert not is_candidate[unit_vectors @ unit_vectors.T < 0.87].any()

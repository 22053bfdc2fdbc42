from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    preserves_extra_columns,
    with_conflicting_columns,
    words,
)
from tierwise.llm import mixing
from tierwise.llm.mixing import sample_mixture, build_mixture_plan
from tierwise.llm.topics import with_topics

CORPUS_SCHEMA = f"{DOCUMENT_SCHEMA}, source string, lang string, topic int, size long"
TARGETS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": 0.0,
}


def document(doc_id):
    rng = Random(doc_id)
    source = rng.choice(["web", "web", "web", "books", "code", "spam"])
    lang = "fr" if rng.random() < (0.5 if source == "books" else 0.25) else "en"
    return (
        doc_id,
        f"text {doc_id}",
        source,
        lang,
        rng.choice([0, 0, 1, 2]),
        rng.randint(50, 150),
    )


def shares(rows, group_column, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += row.size * row[weight_column]
    return {value: total / totals.total() for value, total in totals.items()}


def test_sample_matches_all_target_marginals(table):
    docs = with_conflicting_columns(
        table(CORPUS_SCHEMA, [document(doc_id) for doc_id in range(9000)])
    )
    rows = sample_mixture(docs, TARGETS, "size", fraction=0.5).collect()
    expected = {
        "source": {"web": 0.5, "books": 0.25, "code": 0.25, "spam": 0},
        "lang": TARGETS["lang"],
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for column, expected_shares in expected.items():
        assert shares(rows, column, "probability") == pytest.approx(
            expected_shares, abs=1e-5
        )
        assert shares(rows, column, "sampled") == pytest.approx(
            expected_shares, abs=0.02
        )
    eligible_size = sum(row.size for row in rows if row.source != "spam")
    assert sum(row.size * row.probability for row in rows) == pytest.approx(
        eligible_size / 2, rel=1e-5
    )
    assert max(row.probability for row in rows) == 1 and preserves_extra_columns(rows)
    repartitioned_rows = sample_mixture(
        docs.repartition(5), TARGETS, "size", fraction=0.5
    ).collect()
    assert to_multiset(repartitioned_rows, "doc_id", "sampled") == to_multiset(
        rows, "doc_id", "sampled"
    )


def test_distributed_raking_matches_in_memory_raking(table, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SWEEPS", 2)
    docs = table(CORPUS_SCHEMA, [document(doc_id) for doc_id in range(200)])
    targets = {"source": 0.5, "lang": 0.0}
    in_memory_plan = dict(
        build_mixture_plan(docs, targets, "size", 0.6)
        .select("cell", "probability")
        .collect()
    )
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", 0)
    distributed_plan = dict(
        build_mixture_plan(docs, targets, "size", 0.6)
        .select("cell", "probability")
        .collect()
    )
    assert distributed_plan == pytest.approx(in_memory_plan)


def test_handles_small_sources_nulls_and_duplicates(table):
    rows = [
        (1, "a", "big", 900),
        (2, None, "tiny", 10),
        (None, "c", None, 45),
        (None, "c", "", 45),
    ]
    rows.append((5, "", "no", None))
    result = sample_mixture(
        table(f"{DOCUMENT_SCHEMA}, source string, size long", rows),
        {"source": 0.0},
        "size",
        0.1,
    ).collect()
    assert {row.source: row.probability for row in result} == pytest.approx(
        {"big": 0.05, "tiny": 1, None: 0.5, "": 0.5, "no": 0}, rel=1e-4
    )
    assert len({row.sampled for row in result if row.doc_id is None}) == 1


def test_empty_table(table):
    assert (
        sample_mixture(
            with_topics(table(CORPUS_SCHEMA, [])), TARGETS, "n_words"
        ).collect()
        == []
    )


def test_topics_cluster_by_vocabulary_not_language(table):
    def make_text(doc_id):
        return " ".join(
            Random(doc_id).choices(
                words(doc_id % 5 < 2, 30) + words(10 + doc_id % 3, 30), k=200
            )
        )

    rows = [
        (doc_id, make_text(doc_id), f"lang{doc_id % 3}") for doc_id in range(90)
    ] + [(*row, None) for row in EDGE_CASE_ROWS]
    rows_by_id = {
        row.doc_id: row
        for row in with_topics(
            table(f"{DOCUMENT_SCHEMA}, lang string", rows), n_topics=2
        ).collect()
    }
    assert (
        len({(doc_id % 5 < 2, rows_by_id[doc_id].topic) for doc_id in range(90)}) == 2
    )
    assert rows_by_id[0].topic != rows_by_id[2].topic
    assert (rows_by_id[900].n_words, rows_by_id[906].n_words) == (0, 40_000)


def test_rare_languages_in_large_corpus_are_mean_centred_separately(table):
    topic_words = [words(0, 30), words(1, 30)]
    rows = [
        (
            doc_id,
            " ".join(Random(doc_id).choices(topic_words[doc_id % 2], k=60)),
            "common",
        )
        for doc_id in range(12_000)
    ]
    # Each rare language has two documents, and its most frequent words are the first topic's vocabulary.
    rows += [
        (
            doc_id,
            " ".join(topic_words[0] * 3 + topic_words[doc_id % 2]),
            f"rare{doc_id // 2}",
        )
        for doc_id in range(12_000, 12_040)
    ]
    result = with_topics(
        with_conflicting_columns(table(f"{DOCUMENT_SCHEMA}, lang string", rows)),
        n_topics=2,
    ).collect()
    assert to_multiset(result, "doc_id", "text", "lang") == Counter(
        rows
    ) and preserves_extra_columns(result)
    assert {(row.doc_id % 2, row.topic) for row in result} in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )

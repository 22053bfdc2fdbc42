from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    preserves_extra_columns,
    generate_text,
    with_conflicting_columns,
    words,
)
from tierwise.llm.quality import (
    MIN_SCORE,
    estimate_class_prior,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)


def is_good(number):
    return number % 10 >= 3


def document(number):
    """Generate a synthetic document row containing either prose or one of three kinds of low-quality text."""
    tokens = words(number, 40 + number % 150)
    low_quality_texts = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * len(tokens)),
    ]
    return number, (
        " ".join(tokens) if is_good(number) else low_quality_texts[number % 10]
    )


@pytest.fixture(scope="module")
def model(table):
    trusted_ids = [
        (doc_id,) for doc_id in Random(1).sample(range(1000), 333) if is_good(doc_id)
    ]
    trusted_ids += [trusted_ids[0], (None,), (-1,)]
    docs = table(
        DOCUMENT_SCHEMA,
        [document(doc_id) for doc_id in range(900)] + [(None, None), (2000, "")],
    )
    return fit_quality_model(
        with_conflicting_columns(docs), table("doc_id long", trusted_ids), max_rows=600
    )


def test_estimates_class_prior_without_negative_labels(model):
    assert model.prior == pytest.approx(0.7, abs=0.05)


def test_drops_only_low_quality_documents_on_unseen_data(table, model):
    doc_ids = range(5000, 5300)
    filtered_df = drop_low_quality(
        table(DOCUMENT_SCHEMA, [document(doc_id) for doc_id in doc_ids]), model
    )
    assert filtered_df.columns == ["doc_id", "text"]
    assert {row.doc_id for row in filtered_df.collect()} == set(
        filter(is_good, doc_ids)
    )


def test_edge_case_rows(table, model):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 300) + " | spam" * 5000)]
    result = score_quality(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)), model
    ).collect()
    assert to_multiset(result, "doc_id", "text") == Counter(
        rows
    ) and preserves_extra_columns(result)
    scores = {row.doc_id: row.score for row in result}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[900] == scores[901] == scores[902] < MIN_SCORE
    assert scores[1] < MIN_SCORE < scores[906]


def test_scores_are_neutral_without_trusted_documents(table):
    docs = table(DOCUMENT_SCHEMA, [document(0), document(5)])
    empty_df = table(DOCUMENT_SCHEMA, [])
    assert [
        row.score
        for row in score_quality(docs, fit_quality_model(docs, empty_df)).collect()
    ] == [0.5, 0.5]
    assert score_quality(empty_df, fit_quality_model(empty_df, docs)).collect() == []


def test_class_prior_estimate_uses_widest_pure_bin():
    assert estimate_class_prior(
        np.array([10, 8000, 1990, 0]), np.array([1, 4805, 2194, 3000])
    ) == pytest.approx(0.6)

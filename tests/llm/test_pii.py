"""Tests for PII detection and redaction. All personal data is synthetic."""

import math
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    preserves_extra_columns,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm.pii import calibrate_threshold, find_pii, fit_pii_model, redact_pii
from tierwise.llm.pii_candidates import (
    PII_KINDS,
    find_candidate_spans,
    prefilter_kinds,
    find_rule_spans,
)
from tierwise.llm.pii_examples import generate_synthetic_examples

TEXT_FRAGMENTS = [
    "4111111111111111",
    "4111 1111",
    "255",
    "256",
    "b.c",
    "a@b.c",
    "1.2.3.4",
    *"01..- +(@a_é",
]


@pytest.fixture(scope="module")
def model(table):
    docs = table(
        DOCUMENT_SCHEMA,
        [(doc_id, generate_text(doc_id, 50)) for doc_id in range(50)] + EDGE_CASE_ROWS,
    )
    return fit_pii_model(generate_synthetic_examples(with_conflicting_columns(docs)))


def find_reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert list(find_rule_spans(text, prefilter_kinds(text))) == find_reference_spans(
        text
    )


def test_prefilter_preserves_all_candidates():
    at_variants = ["@", " @ ", " at ", " AT ", " [At] ", "(aT)", "{at} "]
    dot_variants = [".", "[.]", " (.) ", " dot ", " Dot ", " {dot} ", " [DOT] "]
    for at, domain, dot in product(
        at_variants, ["example", "é-1", "x" * 63], dot_variants
    ):
        text = f"jane{at}{domain}{dot}com"
        assert (
            find_candidate_spans(text, prefilter_kinds(text))
            == find_candidate_spans(text, list(PII_KINDS))
            != []
        )


def test_precision_and_recall_on_unseen_examples(table, model):
    examples = generate_synthetic_examples(
        table(
            DOCUMENT_SCHEMA,
            [(doc_id, generate_text(doc_id, 30)) for doc_id in range(500, 540)],
        ),
        2000,
    )
    rows = find_pii(examples.withColumnRenamed("spans", "true"), model).collect()
    true_spans = {
        (row_index, *span) for row_index, row in enumerate(rows) for span in row.true
    }
    predicted_spans = {
        (row_index, *span[:3]): span.by_rule
        for row_index, row in enumerate(rows)
        for span in row.spans
    }
    model_spans = {span for span, by_rule in predicted_spans.items() if not by_rule}
    assert len(true_spans & set(predicted_spans)) >= 0.95 * len(true_spans)
    assert len(true_spans & model_spans) >= max(
        0.95 * len(model_spans), 0.4 * len(true_spans)
    )


def test_redaction_uses_format_and_context(table, model):
    expected = {
        "😀 mail jo@example.com or 192.0.2.7": "😀 mail [EMAIL] or [IP]",
        "ask jo [at] example [dot] org today": "ask [EMAIL] today",
        "or else (202) 555-0143, evenings": "or else [PHONE], evenings",
        "card 4111 1111 1111 1111 12/29 thanks": "card [CARD] 12/29 thanks",
        "please call 2025550143 soon": "please call [PHONE] soon",
        "commit 9fa0641917c2be4d fixed it": "commit 9fa0641917c2be4d fixed it",
        "your order 2025550143 left": "your order 2025550143 left",
        "on 2021-03-14 for $1234567.89, see version 2.0.": "on 2021-03-14 for $1234567.89, see version 2.0.",
    }
    result = (
        redact_pii(table(DOCUMENT_SCHEMA, list(enumerate(expected))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == list(expected.values())


def test_edge_case_rows(table, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" * 200_000 + " @ " + "7" * 200_000 + ".1.1.1 jo@example.com"),
    ]
    result = find_pii(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)), model
    ).collect()
    assert to_multiset(result, "doc_id", "text") == Counter(
        rows
    ) and preserves_extra_columns(result)
    assert [(row.doc_id, span.kind) for row in result for span in row.spans] == [
        (1, "email")
    ]


def test_empty_table(table, model):
    assert find_pii(table(DOCUMENT_SCHEMA, []), model).collect() == []
    assert generate_synthetic_examples(table(DOCUMENT_SCHEMA, []), 50).count() == 50


def test_calibrated_threshold_excludes_low_precision_bins():
    bins = [(300, 100, 100), (100, 10, 8), (-1, 10, 5), (-200, 100, 0)]
    assert calibrate_threshold(bins, 0.7) == pytest.approx(0.5)
    assert 1 < calibrate_threshold(bins, 0.9) < 3
    assert calibrate_threshold([], 0.7) == math.inf

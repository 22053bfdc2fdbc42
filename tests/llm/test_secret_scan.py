"""Tests for secret detection and redaction. All credentials are fake."""

import re
import string
from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    preserves_extra_columns,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm.markov import fit_randomness_model, generate_labelled_samples
from tierwise.llm.secret_scan import find_secrets, redact_secrets

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "q7Zx9KfW2mVb8RtY4LpJ6sHd"
TEXT_FRAGMENTS = [
    HEX,
    HEX[:23],
    ACCESS,
    ACCESS[:19],
    "Password",
    "api_KEY",
    "token",
    "=",
    " : ",
    '"',
    "abc",
    " ",
    "😀",
    "é",
]


@pytest.fixture(scope="module")
def model(table):
    docs = table(
        DOCUMENT_SCHEMA,
        [(doc_id, generate_text(doc_id, 50)) for doc_id in range(100)] + EDGE_CASE_ROWS,
    )
    return fit_randomness_model(
        generate_labelled_samples(with_conflicting_columns(docs))
    )


def find_reference_spans(text):
    rules = [
        (
            "assign",
            r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_spans_match_reference_regexes(table, model):
    rows = [
        (seed, "".join(Random(seed).choices(TEXT_FRAGMENTS, k=25)))
        for seed in range(200)
    ]
    rows += [
        (800, f"😀 {HEX} " * 5000),
        (801, "toKen=abcdefgh token=abcde"),
        *EDGE_CASE_ROWS,
    ]
    result = find_secrets(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)), model
    ).collect()
    assert to_multiset(result, "doc_id", "text") == Counter(
        rows
    ) and preserves_extra_columns(result)
    for row in result:
        assert [span[:3] for span in row.spans if span.by_rule] == find_reference_spans(
            row.text
        )
    assert all(
        span.by_rule
        for row in result
        if row[:2] in EDGE_CASE_ROWS
        for span in row.spans
    )


def test_model_distinguishes_unseen_keys_from_identifiers(table, model):
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(Random(seed).choices(alphabets[seed % 2], k=20 + seed % 20))
        for seed in range(200)
    ]
    non_secrets = """getElementsByTagName MAXIMUM_RETRY_ATTEMPTS internationalisation docs/guides/getting-started
        ConcurrentModificationException release_notes_2021 4111111111111111 ------------------------""".split()
    result = find_secrets(
        table(DOCUMENT_SCHEMA, list(enumerate(keys + non_secrets))), model
    ).collect()
    flagged = {row.text for row in result if row.spans}
    assert len(flagged) >= 0.95 * len(keys) and flagged.isdisjoint(non_secrets)


def test_redaction_replaces_overlapping_spans_once(table, model):
    rows = [
        (1, f'é😀 token = "{HEX}" and {RANDOM}﻿, {ACCESS}'),
        (2, "clean"),
        (3, None),
    ]
    redacted = redact_secrets(table(DOCUMENT_SCHEMA, rows), model)
    assert dict(redacted.collect()) == {
        1: 'é😀 [ASSIGN]" and [RANDOM]﻿, [ACCESS]',
        2: "clean",
        3: None,
    }


def test_query_plan_has_no_python_udf_or_shuffle(spark, model):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = find_secrets(docs, model)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_tables(table):
    docs = table(DOCUMENT_SCHEMA, [])
    assert (
        find_secrets(
            docs, fit_randomness_model(generate_labelled_samples(docs))
        ).collect()
        == []
    )
    invalid_samples = table(
        "token string, is_random boolean",
        [(None, True), ("", False), ("é", True), ("abc", None)],
    )
    assert not any(fit_randomness_model(invalid_samples).log_ratios)

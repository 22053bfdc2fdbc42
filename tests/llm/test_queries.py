"""Tests for the report queries and the end-to-end corpus pipeline."""

import re
import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import test_secret_scan, test_substring_dedup, test_suffix_dedup
from tests.llm.corpora import EDGE_CASE_ROWS, generate_edited_text, generate_text
from tests.llm.test_quality import document, is_good
from tierwise.llm import queries


def read(data_dir, table_name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def digest(content):
    return sha256(content).hexdigest()


def test_deduplication_reports_match_brute_force(spark, data_dir):
    rows = read(data_dir, "documents", "doc_id", "text")
    expected_byte_report = [
        (*stats, digest(kept_bytes))
        for *stats, kept_bytes in test_suffix_dedup.by_brute_force(rows, 50)
    ]
    expected_word_report = [
        (*stats, digest(b" ".join(kept_words)))
        for *stats, kept_words in test_substring_dedup.brute_force_dedup(rows, 20)
    ]
    assert sorted(queries.repeated_bytes(spark, data_dir).collect()) == sorted(
        expected_byte_report
    )
    assert sorted(queries.repeated_passages(spark, data_dir).collect()) == sorted(
        expected_word_report
    )


def test_secrets_report_matches_reference_spans(spark, larger_dir):
    texts = dict(read(larger_dir, "documents", "doc_id", "text"))
    report = queries.secrets(spark, larger_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        serialised_spans = ",".join(
            ":".join(map(str, span))
            for span in test_secret_scan.find_reference_spans(texts[row.doc_id])
        )
        assert row[1:] == (
            *map(serialised_spans.count, ["assign", "access", "hex"]),
            digest(serialised_spans.encode()),
            serialised_spans,
        )


def test_quality_recall_on_held_out_labels(spark, larger_dir):
    labels = dict(read(larger_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


@pytest.mark.slow
def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    # The password is fake.
    injected_rows = [
        (1001, generate_text(1001, 150)),
        (1002, generate_text(1001, 150)),
        (1003, generate_edited_text(1001, 150, 70)),
        (
            1004,
            f"{generate_text(1004, 50)} {generate_text(7777, 25)} {generate_text(2004, 50)}",
        ),
        (
            1005,
            f"{generate_text(1005, 150)} password=madeupword {generate_text(2005, 50)}",
        ),
    ]
    rows = [document(doc_id) for doc_id in range(400)] + injected_rows + EDGE_CASE_ROWS
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "en" if i % 4 else None,
                "source": f"s{i % 3}",
                "n_chars": 0,
            }
            for i, (doc_id, text) in enumerate(rows)
        ],
        "labels": [
            {"doc_id": doc_id, "quality": int(is_good(doc_id))} for doc_id in range(300)
        ],
        "benchmark": [{"item_id": 1, "text": generate_text(7777, 25)}],
    }
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")

    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs, sf_dir):
            assert docs.columns == list(tables["documents"][0])
            stage_inputs.append({row.doc_id: row for row in docs.collect()})
            return stage(session, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sample = corpus_pipeline.run(spark, str(tmp_path)).collect()

    _, filtered, deduplicated, decontaminated, redacted = stage_inputs
    assert set(filtered) & set(range(400)) == set(filter(is_good, range(400)))
    assert set(filtered) - set(deduplicated) == {1002, 1003}
    assert set(deduplicated) - set(decontaminated) == {1004}
    assert [
        doc_id
        for doc_id in decontaminated
        if redacted[doc_id].text != decontaminated[doc_id].text
    ] == [1005]
    assert re.search(r"\w \[ASSIGN] \w", redacted[1005].text) and redacted[
        1005
    ].n_chars == len(redacted[1005].text)
    assert 0 < len(sample) < len(redacted) and all(
        row.text == redacted[row.doc_id].text for row in sample
    )

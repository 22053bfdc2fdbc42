"""Test each pipeline stage in isolation, including rows that an upstream stage would normally drop."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    to_multiset,
    preserves_extra_columns,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(7777, 25)
DUPLICATE_ROW = (4, generate_text(4, 60), "en", "web", 0)
CONTAMINATED_ROW = (
    None,
    f"{generate_text(5, 30_000)} {BENCHMARK_ITEM}",
    None,
    "web",
    None,
)
ROWS = [
    (1, None, None, None, None),
    (2, "", "en", None, 0),
    (3, " \n", None, "web", 2),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    CONTAMINATED_ROW,
    (None, None, None, None, None),
    *(
        (doc_id, generate_text(doc_id, 60), None, None, None)
        for doc_id in range(10, 40)
    ),
]


def texts(rows):
    return Counter(row[:2] for row in rows)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("side_tables")
    pq.write_table(
        pa.table({"doc_id": [None, 4], "quality": [1, None]}), path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1, 2, None], "text": [BENCHMARK_ITEM, None, ""]}),
        path / "benchmark.parquet",
    )
    return str(path)


@pytest.fixture(scope="module")
def after(spark, table, folder):
    def run_stage(stage):
        result = stage(
            spark, with_conflicting_columns(table(SCHEMA, ROWS)), folder
        ).collect()
        assert preserves_extra_columns(result)
        return result

    return run_stage


def test_filter_quality_keeps_all_rows_without_trusted_documents(after):
    assert to_multiset(
        after(corpus_pipeline.filter_quality), "doc_id", "text"
    ) == texts(ROWS)


def test_deduplicate_drops_duplicate_row_and_keeps_blank_texts(after):
    assert to_multiset(after(corpus_pipeline.deduplicate), "doc_id", "text") == texts(
        ROWS
    ) - texts([DUPLICATE_ROW])


def test_decontaminate_detects_item_at_end_of_long_text_with_null_id(after):
    assert to_multiset(after(corpus_pipeline.decontaminate), "doc_id", "text") == texts(
        ROWS
    ) - texts([CONTAMINATED_ROW])


def test_remove_secrets_keeps_all_rows_and_recomputes_n_chars(after):
    result = after(corpus_pipeline.remove_secrets)
    assert to_multiset(result, "doc_id", "text") == texts(ROWS)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in result
    )


def test_mix_samples_rows_with_null_source_and_language(after):
    sampled_rows = after(corpus_pipeline.mix)
    assert to_multiset(sampled_rows, "doc_id", "text").items() <= texts(ROWS).items()
    assert any(
        row.source is None and row.lang is None and row.text for row in sampled_rows
    )
    assert all(
        0 < row.probability <= 1 and row.n_words == len((row.text or "").split())
        for row in sampled_rows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_table(spark, table, folder, name):
    empty_df = table(SCHEMA, [])
    result = dict(corpus_pipeline.STAGES)[name](spark, empty_df, folder)
    assert result.collect() == [] and result.dtypes[:5] == empty_df.dtypes

"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from tierwise.models.tfidf import Term, TermWeighterModel
from tierwise.operators import merge, runs
from tierwise.plans import features, profile, routing, text
from tierwise.plans import runs as run_queries
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return InputTables(spark, data_dir)


def test_lookup_prunes_columns_and_pushes_down_filter(spark, data_dir, plan_of):
    plan = plan_of(routing.lookup_table(spark, data_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        f"{ID_COL}:string,{LABEL_COL}:int",
        f"{ID_COL}:string,{TEXT_COL}:string",
    ]
    assert f"PushedFilters: [In({LABEL_COL}" in plan


@pytest.mark.parametrize(
    ("query", "n_tables"), [(features.enrich_visits, 3), (text.complaint_terms, 2)]
)
def test_joins_shuffle_each_table_once_without_broadcast(
    spark, data_dir, plan_of, query, n_tables
):
    assert (
        re.findall(r"\w*Exchange", plan_of(query(spark, data_dir)))
        == ["Exchange"] * n_tables
    )


def test_train_and_test_joins_reuse_complaints_exchange(spark, data_dir, plan_of):
    coverage = routing.tier_coverage(spark, data_dir)
    coverage.collect()
    assert "ReusedExchange" in plan_of(coverage)


def test_join_is_eliminated_when_side_table_columns_are_unused(inputs, plan_of):
    enriched_df = inputs.enriched(inputs.training)
    assert [
        plan_of(enriched_df.select(name)).count("Join") for name in ("spo2", TEXT_COL)
    ] == [0, 1]


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, inputs, plan_of):
    queries = (
        profile.class_examples,
        run_queries.run_summary,
        run_queries.latest_fold_breakdown,
    )
    dfs = [query(spark, data_dir) for query in queries] + [
        merge.deduplicate_delivery(inputs.delivered_complaints.accepted, ID_COL)
    ]
    for df in dfs:
        assert re.search(r"WindowGroupLimit .*Partial", plan_of(df))


@pytest.mark.parametrize("figures", [runs.summary, runs.latest_folds])
def test_ungrouped_run_log_avoids_single_partition_sort(inputs, plan_of, figures):
    assert "TakeOrderedAndProject" in plan_of(
        figures(runs.filter_cv_runs(inputs.experiment_runs), group_by=())
    )


def test_filters_do_not_duplicate_csv_parsing_or_tokenization(inputs, plan_of):
    weights = TermWeighterModel(TEXT_COL, [Term("pain", 2, 1.0)], 2).entries(
        inputs.chief_complaints, [ID_COL]
    )
    for df in (inputs.delivered_visits.accepted, weights.filter(col("weight") > 0.5)):
        assert plan_of(df).count("regexp_extract_all") == 1

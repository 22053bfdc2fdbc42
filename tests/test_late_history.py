"""Tests that joining patient history only to the visits a model reads gives the same results as joining it to all visits."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tests.comparison import collect_sorted_rows
from tierwise.jobs import predictor, submission
from tierwise.models.cascade import CascadeClassifier
from tierwise.models.settings import DEFAULT_SETTINGS
from tierwise.operators import enrich, joins
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.streaming.visits import predict_arrivals

SMALL_TREE_SETTINGS = DEFAULT_SETTINGS.with_general(
    max_rounds=2, max_depth=2, min_leaf_rows=5
).with_specialist(max_rounds=1)
SETTINGS = replace(SMALL_TREE_SETTINGS, text_scorer=None, tree_rows_per_class=30)
# Synthetic visits as (ID, complaint text, illness flag). The flag determines the acuity.
TRAIN_ROWS = [
    (f"t{n:03d}", "red eye" if n < 60 else ("sprain", "collapse")[n % 2], n % 2)
    for n in range(300)
]
TEST_ROWS = [
    ("a", "sprain", 1),
    ("b", "collapse", 0),
    ("c", "red eye", 1),
    ("d", "new", 1),
    ("e", None, 0),
]


@pytest.fixture(scope="module")
def inputs(spark, table, tmp_path_factory) -> InputTables:
    input_dir = tmp_path_factory.mktemp("visits")
    tables = {
        "visits_train": (
            f"news2_score int, {LABEL_COL} int",
            [(visit_id, 3, 2 - flag) for visit_id, _, flag in TRAIN_ROWS],
        ),
        "visits_test": (
            "news2_score int",
            [(visit_id, 3) for visit_id, *_ in TEST_ROWS],
        ),
        "submission_template": (
            f"{LABEL_COL} int",
            [(visit_id, 3) for visit_id, *_ in TEST_ROWS],
        ),
        "chief_complaints": (
            f"{TEXT_COL} string",
            [(visit_id, text) for visit_id, text, _ in TRAIN_ROWS + TEST_ROWS],
        ),
        "patient_history": (
            "hx_copd int, smoking string",
            [
                (visit_id, flag, "no" if visit_id < "t100" else "yes")
                for visit_id, _, flag in TRAIN_ROWS[9:] + TEST_ROWS * 2
            ],
        ),
    }
    for name, (columns, rows) in tables.items():
        table(f"{ID_COL} string, {columns}", rows).coalesce(1).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return InputTables(spark, str(input_dir))


@pytest.fixture(scope="module")
def joined_first(inputs):
    return CascadeClassifier(SETTINGS).fit(inputs.stored_training())


@pytest.fixture(scope="module")
def answers(inputs, joined_first) -> list[tuple]:
    return collect_sorted_rows(
        joined_first.transform(inputs.enriched(inputs.visits_test))
    )


@pytest.fixture(scope="module")
def model_dir(spark, joined_first, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    predictor.save_predictor(spark, joined_first, path)
    return path


@pytest.fixture
def shuffled(monkeypatch) -> list[set[str]]:
    """Record the visit IDs on the history side of each join, one set per join."""
    ids_per_join = []
    original_attach = enrich.attach_side_table

    def attach_spy(df, side_df, *args):
        if "hx_copd" in side_df.columns:
            ids_per_join.append({row[ID_COL] for row in side_df.collect()})
        return original_attach(df, side_df, *args)

    monkeypatch.setattr(enrich, "attach_side_table", attach_spy)
    return ids_per_join


def test_history_join_gives_same_result_with_and_without_prefilter(
    table, inputs, shuffled, monkeypatch
):
    visits = table(f"{ID_COL} string", [("a",), ("a",), ("t000",), (None,)])
    expected = collect_sorted_rows(enrich.enrich(visits, None, inputs.patient_history))
    assert (
        collect_sorted_rows(enrich.with_history(visits, inputs.patient_history))
        == expected
    )
    assert enrich.with_history(
        visits.filter(lit(False)), inputs.patient_history
    ).isEmpty()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert (
        collect_sorted_rows(enrich.with_history(visits, inputs.patient_history))
        == expected
    )
    all_ids, *later_joins = shuffled
    assert later_joins == [{"a"}, set(), all_ids]


def test_deferred_history_join_trains_identical_trees(
    spark, inputs, joined_first, shuffled, tmp_path
):
    model = predictor.train_predictor(spark, inputs.folder, str(tmp_path), SETTINGS)
    for tier, expected in joined_first.models.items():
        assert (
            model.models[tier].trees.boosters[0].nodes
            == expected.trees.boosters[0].nodes
        )
    general_model = model.models[3]
    assert (
        general_model.inputs.names == joined_first.models[3].inputs.names
        and "smoking_enc" in general_model.inputs.names
    )
    assert "hx_copd" in {
        general_model.inputs.names[position]
        for position in general_model.trees.split_positions()
    }
    assert min(map(len, shuffled)) < len(TRAIN_ROWS) / 3


def test_visits_resolved_by_lookup_skip_history_join(
    spark, inputs, model_dir, answers, shuffled
):
    assert (
        collect_sorted_rows(
            predictor.predict_with_saved(spark, inputs.folder, model_dir)
        )
        == answers
    )
    assert answers[3:] == [("d", 3, None, 1), ("e", 3, None, 2)]
    assert shuffled == [{"c"}, {"d", "e"}]


def test_submission_joins_history_after_routing(spark, inputs, answers, shuffled):
    assert (
        collect_sorted_rows(
            submission.run_submission(spark, inputs.folder, settings=SETTINGS)
        )
        == answers
    )
    assert shuffled[-2:] == [{"c"}, {"d", "e"}]


def test_delivery_scoring_joins_only_required_history(
    spark, table, inputs, model_dir, answers, shuffled, monkeypatch
):
    delivery_df = inputs.with_text(inputs.visits_test).withColumn(LABEL_COL, lit(1))
    monkeypatch.setattr(InputTables, "newly_delivered", lambda *_: delivery_df)
    for name in ("delivered_visits", "delivered_complaints"):
        monkeypatch.setattr(
            InputTables, name, SimpleNamespace(rejected=table("line_text string", []))
        )
    scored_df = predictor.score_delivery(spark, inputs.folder, model_dir)
    assert (
        collect_sorted_rows(scored_df, ID_COL, "tier", "lookup_acuity", "prediction")
        == answers
    )
    assert shuffled == [{"c"}, {"d", "e"}]


def test_streaming_joins_history_after_routing(
    spark, inputs, model_dir, answers, shuffled, tmp_path
):
    arrivals_path = f"{inputs.folder}/visits_test.parquet"
    assert (
        collect_sorted_rows(
            predict_arrivals(
                spark, inputs.folder, model_dir, arrivals_path, str(tmp_path)
            )
        )
        == answers
    )
    assert shuffled == [{"c"}, {"d", "e"}]

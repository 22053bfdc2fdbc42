"""Scoring passes sparse entries directly to the trees and gives the same results as using feature vectors."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_sorted_rows
from tierwise.functions.vectors import active_entries
from tierwise.models import general
from tierwise.models.boosting import INPUTS_COL
from tierwise.models.general import GeneralClassifier, GeneralModel, TreeInputAssembler
from tierwise.models.settings import DEFAULT_SETTINGS, ScorerSettings
from tierwise.plans import holdout
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.session import materialize

SETTINGS = replace(
    DEFAULT_SETTINGS, text_scorer=ScorerSettings(max_iterations=3)
).with_general(max_rounds=2, max_depth=2)
# All visits are synthetic test data.
TRAIN_ROWS = [("red eye", 9.0, 1), ("red eye", 2.0, 2), ("belly ache", 0.1, 3)]
EDGE_CASE_ROWS = [
    ("red red eye", math.inf, 1),
    ("ache", math.nan, 3),
    (None, None, 2),
    ("", 1e-320, 2),
    ("unheard of", -0.0, 5),
]


def visits(table, cases):
    rows = [(f"v{n:03d}", *case) for n, case in enumerate(cases)]
    return materialize(
        table(
            f"{ID_COL} string, {TEXT_COL} string, news2_score double, {LABEL_COL} int",
            rows,
        ).coalesce(1)
    )


@pytest.fixture(scope="module")
def training(table):
    return visits(table, TRAIN_ROWS * 30)


@pytest.fixture(scope="module")
def others(table):
    return visits(table, TRAIN_ROWS + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def model(training) -> GeneralModel:
    return GeneralClassifier(SETTINGS).fit(training)


def test_scoring_entries_match_active_vector_entries(model, others):
    features = model.inputs.features
    for assembler in (
        model.inputs,
        TreeInputAssembler(features, "no_text"),
        TreeInputAssembler(features.with_max_terms(0), "text_only"),
    ):
        expected_df = assembler.transform(others).withColumn(
            INPUTS_COL, active_entries(col(INPUTS_COL))
        )
        assert collect_sorted_rows(
            assembler.for_scoring(others)
        ) == collect_sorted_rows(expected_df)


def test_prediction_does_not_build_input_vectors(model, others, monkeypatch):
    expected = collect_sorted_rows(
        model.trees.transform(model.inputs.transform(others)).drop(INPUTS_COL)
    )
    monkeypatch.setattr(
        general,
        "sparse_vector",
        lambda *_: pytest.fail("A vector is built only to be taken apart."),
    )
    fresh_assembler = TreeInputAssembler(
        model.inputs.features, model.inputs.group, model.inputs.text_scorer
    )
    assert (
        collect_sorted_rows(
            GeneralModel(fresh_assembler, model.trees).transform(others)
        )
        == expected
    )


def test_early_stopping_is_unchanged_without_validation_vectors(
    model, training, others, monkeypatch
):
    classifier = GeneralClassifier(
        SETTINGS, validation=others, features=model.inputs.features
    )
    assembler, trainer = classifier.prepare(training)
    vectors_df = materialize(assembler.transform(others))
    expected = trainer.fit(SETTINGS.general, vectors_df)
    fresh_assembler = TreeInputAssembler(
        assembler.features, assembler.group, assembler.text_scorer
    )
    monkeypatch.setattr(classifier, "prepare", lambda _: (fresh_assembler, trainer))
    monkeypatch.setattr(
        general,
        "sparse_vector",
        lambda *_: pytest.fail("A held-out row is made into a vector."),
    )
    assert classifier.fit(training).trees.curve == expected.curve
    assert collect_sorted_rows(
        classifier.predict_held_out(training, others)
    ) == collect_sorted_rows(expected.transform(vectors_df).drop(INPUTS_COL))


def test_feature_groups_share_text_scorers(spark, model, training, others, monkeypatch):
    fit_calls = []
    original_fit = general.LogisticRegression.fit
    monkeypatch.setattr(
        general.LogisticRegression,
        "fit",
        lambda estimator, df: fit_calls.append(estimator)
        or original_fit(estimator, df),
    )
    monkeypatch.setattr(holdout, "_split", lambda *_: (training, others))
    n_correct = dict(
        collect_sorted_rows(
            holdout.feature_group_ablation(spark, "", SETTINGS),
            "feature_group",
            "n_correct",
        )
    )
    assert len(fit_calls) == SETTINGS.text_scorer.n_parts + 1
    for group in ("all", "text_only"):
        group_settings = replace(SETTINGS, feature_group=group)
        standalone_model = GeneralClassifier(
            group_settings, validation=others, features=model.inputs.features
        ).fit(training)
        assert n_correct[group] == standalone_model.trees.curve.best_n_correct

"""Tests for the three-tier cascade on synthetic visits with a known labelling rule.

The complaint text determines the acuity, except for ``red eye``, where the NEWS2 score decides between 1 and 2.
"""

from dataclasses import replace

import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import col

from tests.comparison import collect_sorted_rows
from tierwise.jobs.predictor import describe_predictor, load_predictor, save_predictor
from tierwise.models import validation
from tierwise.models.cascade import CascadeClassifier, CascadeModel
from tierwise.models.general import GeneralClassifier
from tierwise.models.lookup import Router
from tierwise.models.settings import DEFAULT_SETTINGS
from tierwise.models.validation import choose_fit_parallelism
from tierwise.operators.checks import CheckFailed
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.session import materialize

SETTINGS = DEFAULT_SETTINGS.with_general(max_rounds=2, max_depth=3).with_specialist(
    max_rounds=2
)
SCHEMA = f"{ID_COL} string, {TEXT_COL} string, news2_score int, {LABEL_COL} int"
CASES = [
    ("red eye", 9, 1),
    ("red eye", 2, 2),
    ("red eye", 1, 2),
    ("belly ache", 1, 3),
    ("lost inhaler", 1, 5),
]


class FailOnFitEstimator(Estimator):
    def _fit(self, dataset):
        raise AssertionError("No visit needs this tier.")


def visits(table, cases):
    return table(SCHEMA, [(f"v{i:03d}", *case) for i, case in enumerate(cases)])


@pytest.fixture(scope="module")
def training(table):
    return materialize(
        visits(
            table, CASES * 40 + [("lost inhaler", 1, 0), ("belly ache", 1, None)]
        ).coalesce(2)
    )


def test_routes_visits_to_expected_tier_before_and_after_reload(
    spark, table, training, tmp_path
):
    cases = [
        ("belly ache", 17),
        ("red eye", 12),
        ("red eye", None),
        ("Lost inhaler again", 1),
        ("RED EYE", 9),
    ]
    test_df = visits(table, [(*case, None) for case in cases]).drop(LABEL_COL)
    model = CascadeClassifier(SETTINGS).fit(training)
    predictions = collect_sorted_rows(model.transform(test_df))
    assert [row[1:] for row in predictions] == [
        (1, 3, 3),
        (2, None, 1),
        (2, None, 2),
        (3, None, 5),
        (3, None, 1),
    ]
    save_predictor(spark, model, str(tmp_path))
    assert (
        collect_sorted_rows(load_predictor(spark, str(tmp_path)).transform(test_df))
        == predictions
    )


def test_fit_predict_skips_training_unused_tiers(table, training):
    cascade = CascadeClassifier(
        specialist=FailOnFitEstimator(), general=FailOnFitEstimator()
    )
    predictions_df = cascade.fit_predict(
        training, visits(table, [("lost inhaler", 0, None)])
    )
    assert collect_sorted_rows(predictions_df, "tier", "prediction") == [(1, 5)]


def test_skips_specialist_without_ambiguous_texts(spark, table):
    unambiguous_df = materialize(visits(table, [("cut", 1, 4), ("graze", 1, 4)]))
    model = CascadeClassifier(SETTINGS, specialist=FailOnFitEstimator()).fit(
        unambiguous_df
    )
    assert collect_sorted_rows(
        model.transform(visits(table, [(None, None, None)])), "tier", "prediction"
    ) == [(3, 4)]
    assert {row[1:] for row in describe_predictor(spark, model).collect()} == {
        (None, 2, 0, 0, 0)
    }


def test_trees_can_split_on_individual_tfidf_features(training):
    model = GeneralClassifier(replace(SETTINGS, text_scorer=None)).fit(training)
    assert model.inputs.names == model.inputs.features.feature_names
    valid_df = training.filter(col(LABEL_COL) > 0)
    assert (
        model.transform(valid_df).filter(col("prediction") != col(LABEL_COL)).isEmpty()
    )


def test_general_classifier_requires_valid_label(table):
    with pytest.raises(ValueError, match="no rows with a valid label"):
        GeneralClassifier().fit(visits(table, [("cut", 1, 0)]))


def test_predictor_failing_save_verification_cannot_be_loaded(
    spark, training, tmp_path, monkeypatch
):
    model, corrupted_model = (
        CascadeModel(Router().fit(df), {})
        for df in (training, training.filter(col(LABEL_COL) != 3))
    )
    monkeypatch.setattr(model, "save", corrupted_model.save)
    with pytest.raises(CheckFailed, match="differently"):
        save_predictor(spark, model, str(tmp_path), verify_on=training)
    with pytest.raises(FileNotFoundError, match="no saved predictor"):
        load_predictor(spark, str(tmp_path))


def test_only_small_fits_run_in_parallel(spark):
    assert choose_fit_parallelism(spark, 1_000) > 1
    assert choose_fit_parallelism(spark, 10**11) == 1

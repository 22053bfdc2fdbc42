import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit, when, xxhash64

from tests.samples import NAN
from tierwise.functions.vectors import sparse_vector
from tierwise.models import boosting, votes
from tierwise.models.boosting import (
    INPUTS_COL,
    BoostedTrees,
    ErrorCurve,
    TreeSettings,
    TreeTrainer,
)

SETTINGS = TreeSettings(max_rounds=4, max_depth=2, learning_rate=0.5)


def examples(table, rows):
    df = table(
        "id int, label int, x double, y double",
        [(i, *row) for i, row in enumerate(rows)],
    )
    return df.withColumns(
        {
            INPUTS_COL: array_to_vector(boosting.to_finite_array(["x", "y"])),
            "weight": lit(1.0),
        }
    )


def make_trainer(table, rows) -> TreeTrainer:
    return TreeTrainer(
        examples(table, rows), "id", "label", Counter(row[0] for row in rows)
    )


def make_noisy_rows(seed: int) -> list[tuple]:
    points = np.random.default_rng(seed).normal(size=(400, 3)).tolist()
    return [(2 if x + y + noise / 2 > 0 else 1, x, y) for x, y, noise in points]


def n_wrong(model: BoostedTrees, df) -> int:
    return model.transform(df).filter(col("prediction") != col("label")).count()


@pytest.fixture(scope="module")
def binary(table) -> BoostedTrees:
    return make_trainer(table, make_noisy_rows(1)).fit(SETTINGS)


def test_class_splits_recursively_bisect_labels():
    assert boosting.build_class_splits([1, 2, 3, 4, 5]) == [
        ((1, 2), (3, 4, 5)),
        ((1,), (2,)),
        ((3,), (4, 5)),
        ((4,), (5,)),
    ]
    assert boosting.build_class_splits([3]) == []


def test_early_stopping_triggers_after_patience_rounds_without_improvement():
    curve = ErrorCurve(100, [9, 7, 7, 8, 7, 1])
    assert curve.until_stop(3) == (100, [9, 7, 7, 8, 7])
    assert (curve.until_stop(3).best_round, curve.until_stop(3).best_accuracy) == (
        2,
        0.93,
    )
    assert curve.until_stop(4) == curve


def test_leaf_votes_sum_to_booster_margin(table, binary):
    validation_df = examples(table, make_noisy_rows(2))
    (booster,) = binary.boosters
    for row in booster.with_margin(
        booster.with_votes(validation_df, "votes", 4), "margin", 4
    ).collect():
        assert sum(row.votes) == pytest.approx(row.margin)


def test_error_curve_matches_models_trained_for_fewer_rounds(table, binary):
    validation_df = examples(table, make_noisy_rows(2))
    trainer = make_trainer(table, make_noisy_rows(1))
    expected_errors = [
        n_wrong(trainer.fit(replace(SETTINGS, max_rounds=rounds)), validation_df)
        for rounds in (1, 2, 3, 4)
    ]
    assert binary.error_curve(validation_df, "label") == (400, expected_errors)
    assert len(set(expected_errors)) > 1


def test_early_stopping_keeps_best_round(table):
    validation_df = examples(table, make_noisy_rows(2))
    model = make_trainer(table, make_noisy_rows(1)).fit(
        replace(SETTINGS, max_rounds=1000, patience=2), validation=validation_df
    )
    assert len(model.curve.n_wrong) == model.n_rounds + 2
    assert model.boosters[0].model.getNumTrees < 3 * len(model.curve.n_wrong)
    assert n_wrong(model, validation_df) == min(model.curve.n_wrong)


def test_early_stopping_without_separate_validation_set(table):
    model = make_trainer(table, make_noisy_rows(1)).fit_to_own_stop(
        replace(SETTINGS, max_rounds=1000, patience=2)
    )
    assert model.boosters[0].model.getNumTrees == model.n_rounds < 100
    assert n_wrong(model, examples(table, make_noisy_rows(2))) < 120


def test_drops_only_features_too_sparse_for_min_leaf_size(table):
    def get_selected_features(n_nonzero: int) -> list[int]:
        rows = [(1, 1.0, 0.0)] * 50 + [(2, 1.0, 1.0)] * n_nonzero
        return (
            make_trainer(table, rows)
            .fit(replace(SETTINGS, max_rounds=1))
            .boosters[0]
            .positions
        )

    assert (get_selected_features(19), get_selected_features(20)) == ([0], [0, 1])


def test_model_is_independent_of_cluster_parallelism(spark, monkeypatch):
    monkeypatch.setattr(boosting, "VALUES_PER_TASK", 50_000)
    x, y, noise = (xxhash64("id", lit(seed)) / 2.0**63 for seed in range(3))
    columns = {
        "label": (x + y + noise > 0).cast("int"),
        INPUTS_COL: array_to_vector(array(x, y)),
        "weight": lit(1.0),
    }

    def fit_tree_nodes(n_cores: int) -> list:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        train_df = spark.range(0, 60_000, numPartitions=n_cores).withColumns(columns)
        class_counts = dict(train_df.groupBy("label").count().collect())
        return (
            TreeTrainer(train_df, "id", "label", class_counts)
            .fit(SETTINGS)
            .boosters[0]
            .nodes
        )

    assert fit_tree_nodes(1) == fit_tree_nodes(4)


def test_reloaded_model_predicts_correctly_with_missing_and_infinite_values(
    spark, table, tmp_path
):
    cases = [
        (1, None, 0.0),
        (1, NAN, 0.0),
        (2, 0.0, 0.0),
        (4, 0.0, 1.0),
        (5, math.inf, 1.0),
    ]
    make_trainer(table, cases * 25).fit(replace(SETTINGS, max_rounds=2)).save(
        spark, str(tmp_path)
    )
    assert n_wrong(BoostedTrees.load(spark, str(tmp_path)), examples(table, cases)) == 0


def test_single_class_trains_no_trees(table):
    validation_df = examples(table, [(3, 5.0, None), (4, 5.0, None)])
    model = make_trainer(table, [(3, 0.0, 0.0)]).fit(SETTINGS, validation=validation_df)
    assert (model.boosters, model.curve, n_wrong(model, validation_df)) == (
        [],
        (2, [1, 1, 1, 1]),
        1,
    )


@pytest.fixture(scope="module")
def sparse_rows(spark):
    """Three-class dataset with 50 features, where each row sets one dense feature and one of six sparse features."""
    x, y, noise = (xxhash64("id", lit(seed)) / 2.0**63 for seed in range(3))
    sparse_index = (col("id") % 6).cast("int")
    score = x + y * (sparse_index - 2) + noise / 2
    return spark.range(0, 900, numPartitions=2).withColumns(
        {
            "label": (score > -0.5).cast("int") + (score > 0.5).cast("int"),
            INPUTS_COL: sparse_vector(
                50, array(lit(1), 10 + 5 * sparse_index), array(x, y)
            ),
            "weight": lit(1.0),
        }
    )


@pytest.fixture(scope="module")
def deep(sparse_rows) -> BoostedTrees:
    class_counts = dict(sparse_rows.groupBy("label").count().collect())
    return TreeTrainer(sparse_rows, "id", "label", class_counts).fit(
        replace(SETTINGS, max_depth=6)
    )


def compute_mllib_margins(booster: boosting.Booster, df) -> dict[int, float]:
    sliced_df = VectorSlicer(
        inputCol=INPUTS_COL, outputCol="own", indices=booster.positions
    ).transform(df)
    model = booster.model.copy().setFeaturesCol("own").setRawPredictionCol("raw")
    return {
        row.id: row.raw[1]
        for row in model.transform(sliced_df).select("id", "raw").collect()
    }


def forbid_row_by_row_scoring(monkeypatch) -> None:
    for transformer_cls in (VectorSlicer, GBTClassificationModel):
        monkeypatch.setattr(
            transformer_cls,
            "transform",
            lambda *_: pytest.fail("Rows are scored one at a time."),
        )


def test_error_curve_is_computed_in_blocks_and_matches_mllib(
    sparse_rows, deep, monkeypatch
):
    validation_df = sparse_rows.withColumn(
        "label", when(col("id") < 5, 9).otherwise(col("label"))
    )
    root_margins, child_margins = (
        compute_mllib_margins(booster, validation_df) for booster in deep.boosters
    )
    expected = sum(
        row.label
        != (1 + (child_margins[row.id] > 0) if root_margins[row.id] > 0 else 0)
        for row in validation_df.collect()
    )
    forbid_row_by_row_scoring(monkeypatch)
    curve = deep.error_curve(validation_df, "label")
    assert (curve.n_valid, curve.n_wrong[-1]) == (900, expected)
    monkeypatch.setattr(votes, "ROWS_PER_BLOCK", 13)
    assert deep.error_curve(validation_df, "label") == curve


def test_scoring_is_single_pass_and_matches_mllib_margins(
    sparse_rows, deep, monkeypatch
):
    expected = [
        compute_mllib_margins(booster, sparse_rows) for booster in deep.boosters
    ]
    forbid_row_by_row_scoring(monkeypatch)
    monkeypatch.setattr(votes, "ROWS_PER_BLOCK", 13)
    for booster, margins in zip(deep.boosters, expected, strict=True):
        scored_df = booster.with_margin(sparse_rows, "margin", deep.n_rounds).select(
            "id", "margin"
        )
        assert dict(scored_df.collect()) == pytest.approx(margins, abs=1e-12)
    assert (
        n_wrong(deep, sparse_rows) == deep.error_curve(sparse_rows, "label").n_wrong[-1]
    )
    assert (
        deep.transform(sparse_rows)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_values_at_split_thresholds_take_same_branch_as_mllib(table, binary):
    (booster,) = binary.boosters
    thresholds = [node.threshold for node in booster.nodes if node.left >= 0]
    boundary_df = examples(
        table, [(1, x, y) for x in [*thresholds, None] for y in [*thresholds, math.inf]]
    )
    scored_df = booster.with_margin(boundary_df, "margin", binary.n_rounds).select(
        "id", "margin"
    )
    assert dict(scored_df.collect()) == pytest.approx(
        compute_mllib_margins(booster, boundary_df), abs=1e-12
    )


def test_fits_on_same_features_materialize_training_data_once(
    table, binary, monkeypatch
):
    trainer = make_trainer(table, make_noisy_rows(1))
    materialized_dfs = []
    original_materialize = boosting.materialize
    monkeypatch.setattr(
        boosting,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    trainer.fit(replace(SETTINGS, max_rounds=1, max_depth=1, learning_rate=0.1))
    assert trainer.fit(SETTINGS).boosters[0].nodes == binary.boosters[0].nodes
    assert len(materialized_dfs) == 1
    assert (
        trainer.fit(replace(SETTINGS, max_rounds=1, min_leaf_rows=1000))
        .boosters[0]
        .model.numFeatures
        == 1
    )
    assert len(materialized_dfs) == 2


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(10**7, 5), (4 * 10**8, 64), (11 * 10**8, 69)]
)
def test_large_inputs_increase_partition_size_before_partition_count(
    table, n_rows, n_tasks
):
    trainer = TreeTrainer(
        examples(table, make_noisy_rows(1)),
        "id",
        "label",
        {1: n_rows // 2, 2: n_rows // 2},
    )
    partitioned_df = trainer._examples(boosting.Division((1,), (2,)), [0, 1])
    assert (partitioned_df.rdd.getNumPartitions(), partitioned_df.count()) == (
        n_tasks,
        400,
    )


def test_scoring_does_not_create_python_object_per_node(sparse_rows, deep, monkeypatch):
    booster = replace(deep.boosters[0])
    monkeypatch.setattr(
        boosting, "tree_nodes", lambda *_: pytest.fail("Every node is made into a row.")
    )
    scored_df = booster.with_margin(sparse_rows, "margin", deep.n_rounds).select(
        "id", "margin"
    )
    assert dict(scored_df.collect()) == pytest.approx(
        compute_mllib_margins(booster, sparse_rows), abs=1e-12
    )


def test_large_validation_set_skips_short_fit_and_stops_at_same_round(
    spark, table, monkeypatch
):
    x, y = (xxhash64("id", lit(seed)) / 2.0**62 for seed in range(2))
    columns = {
        "label": 1 + (x + y > 0).cast("int"),
        INPUTS_COL: array_to_vector(array(x, y)),
    }
    validation_df = spark.range(0, 100_000, numPartitions=2).withColumns(columns)
    settings = replace(SETTINGS, max_rounds=12, learning_rate=0.2, patience=3)
    trainer = make_trainer(table, make_noisy_rows(1))
    rounds_per_fit = []
    original_fit_rounds = TreeTrainer._fit_rounds
    monkeypatch.setattr(
        trainer,
        "_fit_rounds",
        lambda fit_settings, n: rounds_per_fit.append(n)
        or original_fit_rounds(trainer, fit_settings, n),
    )
    direct_model = trainer.fit(settings, validation_df)
    assert rounds_per_fit == [12]

    monkeypatch.setattr(boosting, "MANY_VALIDATION_ROWS", 100_001)
    stepwise_model = trainer.fit(settings, validation_df)
    assert rounds_per_fit[1:] == [9, 12]
    assert (direct_model.curve, direct_model.n_rounds) == (
        stepwise_model.curve,
        stepwise_model.n_rounds,
    )
    assert direct_model.boosters[0].nodes == stepwise_model.boosters[0].nodes

"""Tests for jobs and queries that train models. Rows, folds and routing must match exactly; models are evaluated on holdout accuracy."""

import csv
import json
import statistics
from collections import Counter

import pytest

from tests.comparison import collect_sorted_rows, run_sql
from tierwise import specs
from tierwise.jobs import predictor, study, submission, tuning, validation
from tierwise.models.settings import DEFAULT_SETTINGS
from tierwise.operators.checks import CheckFailed
from tierwise.plans import holdout
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.sources import files, schemas
from tierwise.sources.run_log import read_log_strict

pytestmark = pytest.mark.slow

SMALL_TREE_SETTINGS = DEFAULT_SETTINGS.with_general(
    max_rounds=2, max_depth=3
).with_specialist(max_rounds=2)


def query_view_by_id(view: str, data_dir: str) -> dict[str, dict]:
    return {
        row[ID_COL]: row
        for row in run_sql(
            specs.with_shared_views(f"FROM {view}"), data_dir
        ).to_pylist()
    }


def accuracy_over_baseline(pairs) -> float:
    """Return the accuracy of (label, prediction) pairs minus the majority-class baseline accuracy."""
    labels, predictions = zip(*pairs)
    n_correct = sum(
        label == prediction for label, prediction in zip(labels, predictions)
    )
    return (n_correct - max(Counter(labels).values())) / len(labels)


def read_exported_rows(output_dir) -> list[tuple]:
    rows = []
    for part_file in (output_dir / submission.EXPORT_DIR).glob("*.csv"):
        header, *records = csv.reader(part_file.read_text().splitlines())
        assert header == [ID_COL, LABEL_COL]
        rows += [(visit_id, int(acuity)) for visit_id, acuity in records]
    return sorted(rows)


def read_report(output_dir, name: str) -> list[dict]:
    return json.loads((output_dir / "reports" / f"{name}.json").read_text())


def assert_predictions_match_tiers(
    rows, expected_routes: dict[str, dict], prediction_col: str
) -> None:
    assert sorted(row[ID_COL] for row in rows) == sorted(expected_routes)
    for row in rows:
        assert (row.tier, row.lookup_acuity) == (
            expected_routes[row[ID_COL]]["tier"],
            expected_routes[row[ID_COL]]["lookup_acuity"],
        )
        assert (
            row[prediction_col]
            in {1: [row.lookup_acuity], 2: [1, 2], 3: [1, 2, 3, 4, 5]}[row.tier]
        )


@pytest.fixture(scope="module")
def folded(odd_dir):
    return query_view_by_id("out_of_fold", odd_dir)


@pytest.fixture(scope="module")
def routed(odd_dir):
    return query_view_by_id("routed", odd_dir)


@pytest.fixture(scope="module")
def held_out(folded):
    return {
        visit_id: row[LABEL_COL] for visit_id, row in folded.items() if row["fold"] == 1
    }


@pytest.fixture(scope="module")
def commonest_share(held_out):
    return max(Counter(held_out.values()).values()) / len(held_out)


def test_holdout_beats_baseline_with_default_settings(spark, odd_dir, held_out):
    rows = collect_sorted_rows(holdout.holdout_train_predict(spark, odd_dir))
    assert [row[:2] for row in rows] == sorted(held_out.items())
    assert accuracy_over_baseline(row[1:] for row in rows) >= 0.4


def test_early_stopping_curve(spark, odd_dir, held_out, commonest_share):
    curve = sorted(
        holdout.early_stopping_curve(
            spark, odd_dir, SMALL_TREE_SETTINGS.with_general(max_rounds=3)
        ).collect()
    )
    assert [(row.round_num, row.n_valid, row.max_rounds) for row in curve] == [
        (n, len(held_out), 3) for n in (1, 2, 3)
    ]
    best = min(curve, key=lambda row: row.n_wrong)
    assert [row for row in curve if row.is_best] == [best]
    assert best.valid_error == best.n_wrong / best.n_valid <= 1 - commonest_share - 0.2


def test_default_early_stopping_ends_50_rounds_after_best_round(spark, odd_dir):
    curve = sorted(holdout.early_stopping_curve(spark, odd_dir).collect())
    (best_round,) = (row.round_num for row in curve if row.is_best)
    assert curve[-1].round_num == best_round + 50 < curve[-1].max_rounds == 1000


def test_early_stopping_runs_independently_per_fold(
    spark, odd_dir, folded, commonest_share
):
    settings = SMALL_TREE_SETTINGS.with_general(max_rounds=1000, patience=2)
    stopping_rounds = sorted(
        validation.find_stopping_rounds(spark, odd_dir, settings).collect()
    )
    fold_sizes = Counter(row["fold"] for row in folded.values())
    assert [row[:3] for row in stopping_rounds] == [
        (fold, len(folded) - fold_sizes[fold], fold_sizes[fold]) for fold in range(1, 6)
    ]
    for (
        _,
        _,
        n_valid,
        error_counts,
        best_round,
        last_round,
        accuracy,
    ) in stopping_rounds:
        assert (
            len(error_counts)
            == last_round
            == best_round + 2
            == error_counts.index(min(error_counts)) + 3
        )
        assert (
            accuracy == pytest.approx(1 - min(error_counts) / n_valid)
            and accuracy >= commonest_share + 0.2
        )


def test_delivery_scores_match_exported_predictions(spark, odd_dir, tmp_path):
    predictor.train_predictor(
        spark, odd_dir, str(tmp_path / "model"), SMALL_TREE_SETTINGS
    )
    result = predictor.score_delivery(
        spark, odd_dir, str(tmp_path / "model"), str(tmp_path)
    )
    assert result.columns == [
        ID_COL,
        "tier",
        "lookup_acuity",
        "prediction",
        "true_acuity",
        "is_error",
    ]
    rows = result.collect()
    expected_tiers = run_sql(
        specs.load("tierwise.plans", "delivery_lookup_accuracy"), odd_dir
    )
    assert Counter(row.tier for row in rows) == Counter(
        {row["tier"]: row["n_visits"] for row in expected_tiers.to_pylist()}
    )
    assert_predictions_match_tiers(
        rows, {row[ID_COL]: row for row in rows}, "prediction"
    )
    assert read_exported_rows(tmp_path) == collect_sorted_rows(
        result, ID_COL, "prediction"
    )
    n_errors = sum(row.prediction != row.true_acuity for row in rows)
    assert (
        n_errors
        == sum(row.is_error for row in rows)
        == len(rows) - read_report(tmp_path, "accuracy")[0]["n_correct"]
    )
    assert n_errors == sum(
        pair["n_errors"] for pair in read_report(tmp_path, "confusion_pairs")
    )


def test_corrupted_vocabulary_fails_reload_check(spark, odd_dir, tmp_path, monkeypatch):
    original_write_json = files.write_json

    def write_corrupted_json(session, path, state):
        for entry in state["terms"] if path.endswith("features.json") else ():
            entry["term"] += "" if entry["term"] == "unknown" else " x"
        original_write_json(session, path, state)

    monkeypatch.setattr(files, "write_json", write_corrupted_json)
    with pytest.raises(CheckFailed):
        predictor.fit_predictor(spark, odd_dir, str(tmp_path), SMALL_TREE_SETTINGS)
    with pytest.raises(FileNotFoundError):
        predictor.load_predictor(spark, str(tmp_path))


def test_vocabulary_size_sweep(spark, odd_dir, folded, held_out, commonest_share):
    sweep = sorted(
        holdout.vocabulary_size_sweep(spark, odd_dir, SMALL_TREE_SETTINGS).collect()
    )
    n_terms = (
        run_sql(specs.load("tierwise.plans", "fold_vocabularies"), odd_dir)["fold"]
        .to_pylist()
        .count(1)
    )
    split_sizes = len(folded) - len(held_out), len(held_out)
    assert [row[:4] for row in sweep] == [
        (k, min(k, n_terms), *split_sizes) for k in (50, 150, 300, 500, 1000, 2000)
    ]
    assert min(row.accuracy for row in sweep) >= commonest_share + 0.2
    assert sweep[-1].accuracy > sweep[0].accuracy


def test_feature_group_ablation(spark, odd_dir, commonest_share):
    scores = {
        row.feature_group: row
        for row in holdout.feature_group_ablation(
            spark, odd_dir, SMALL_TREE_SETTINGS
        ).collect()
    }
    assert set(scores) == {"all", "text_only", "no_text"}
    assert all(
        row.accuracy > row.baseline_accuracy == commonest_share
        for row in scores.values()
    )
    assert scores["all"].accuracy > scores["no_text"].accuracy


def test_cross_validation_logs_only_completed_runs(
    spark, odd_dir, folded, commonest_share, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(validation, "predict_out_of_fold", raise_interrupted)
        validation.run_cross_validation(spark, odd_dir, str(tmp_path))
    scores = sorted(
        validation.run_cross_validation(
            spark, odd_dir, str(tmp_path), settings=SMALL_TREE_SETTINGS
        ).collect()
    )

    fold_sizes = Counter(row["fold"] for row in folded.values())
    assert [row[:3] for row in scores] == [
        (fold, len(folded) - fold_sizes[fold], fold_sizes[fold]) for fold in range(1, 6)
    ]
    accuracies = [row.n_correct / row.n_valid for row in scores]
    assert min(accuracies) >= commonest_share + 0.4
    (logged_run,) = read_log_strict(spark, str(tmp_path)).collect()
    assert logged_run.fold_scores == pytest.approx(accuracies, abs=1e-6)
    for row in [logged_run, *scores]:
        assert row.cv_score == pytest.approx(statistics.mean(accuracies), abs=1e-6)
        assert row.cv_std == pytest.approx(statistics.pstdev(accuracies), abs=1e-6)


def test_written_error_counts_match_returned_rows(spark, odd_dir, folded, tmp_path):
    rows = validation.run_error_analysis(
        spark, odd_dir, str(tmp_path), SMALL_TREE_SETTINGS
    ).collect()
    expected = {
        (visit_id, row["fold"], row[TEXT_COL], row[LABEL_COL])
        for visit_id, row in folded.items()
    }
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert all(row.is_error == (row.prediction != row[LABEL_COL]) for row in rows)

    errors = [row for row in rows if row.is_error]
    assert read_report(tmp_path, "total_errors") == [{"n_errors": len(errors)}]
    confusion_counts = Counter((row[LABEL_COL], row.prediction) for row in errors)
    assert {
        row[:2]: row.n_errors
        for row in spark.read.parquet(str(tmp_path / "confusion_pairs")).collect()
    } == confusion_counts
    errors_by_text = Counter(
        row[TEXT_COL] for row in errors if row[TEXT_COL] is not None
    )
    ranked = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "errors_by_text")),
        "error_rank",
        TEXT_COL,
        "n_errors",
    )
    assert [row[1:] for row in ranked] == sorted(
        errors_by_text.items(), key=lambda item: (-item[1], item[0])
    )


def test_cascade_is_refitted_per_fold(spark, odd_dir, folded, tmp_path):
    rows = validation.cross_validate_cascade(
        spark, odd_dir, str(tmp_path), SMALL_TREE_SETTINGS
    ).collect()
    assert_predictions_match_tiers(rows, folded, "prediction")
    assert (
        accuracy_over_baseline(
            (row[LABEL_COL], row.prediction) for row in rows if row.tier == 3
        )
        >= 0.1
    )
    tier_counts = {
        row["tier"]: row["n_valid"]
        for row in read_report(tmp_path, "accuracy_per_tier")
    }
    assert tier_counts == Counter(row.tier for row in rows)
    assert len(read_report(tmp_path, "accuracy_per_fold")) == 5


def test_tuning_keeps_only_trials_that_improve_score(spark, odd_dir, tmp_path):
    stump_settings = SMALL_TREE_SETTINGS.with_general(max_rounds=1, max_depth=1)
    trials = {"deeper": {"max_depth": 3}, "no_splits": {"min_leaf_rows": 10**6}}
    result = tuning.tune_trees(
        spark, odd_dir, str(tmp_path), settings=stump_settings, trials=trials
    )
    assert collect_sorted_rows(
        result, "trial_num", "trial", "decision", "is_chosen"
    ) == [
        (1, "current", "keep", False),
        (2, "deeper", "keep", True),
        (3, "no_splits", "revert", False),
    ]
    logged_scores = collect_sorted_rows(
        read_log_strict(spark, str(tmp_path), {"trial": "string"}), "trial", "cv_score"
    )
    assert dict(logged_scores) == pytest.approx(
        dict(collect_sorted_rows(result, "trial", "cv_score")), abs=1e-6
    )


def test_submission_overwrites_partial_export(spark, odd_dir, routed, tmp_path, caplog):
    (tmp_path / submission.EXPORT_DIR).mkdir()
    (tmp_path / submission.EXPORT_DIR / "part-stale.csv").write_text(
        f"{ID_COL},{LABEL_COL}\nstale,"
    )
    result = submission.run_submission(
        spark, odd_dir, str(tmp_path), SMALL_TREE_SETTINGS
    )
    rows = result.collect()
    assert_predictions_match_tiers(rows, routed, LABEL_COL)
    assert read_exported_rows(tmp_path) == collect_sorted_rows(
        result, ID_COL, LABEL_COL
    )
    tier_counts = {
        row["tier"]: row["n_rows"] for row in read_report(tmp_path, "rows_per_tier")
    }
    assert tier_counts == Counter(row.tier for row in rows)
    assert f"The export has {len(rows)} rows" in caplog.text
    assert ("label 0", 0) in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine" / "bad_labels"))
    )


@pytest.mark.parametrize(
    ("acuity", "columns"),
    [(None, [ID_COL, LABEL_COL]), (6, [ID_COL, LABEL_COL]), (3, [LABEL_COL, ID_COL])],
)
def test_export_writes_nothing_when_validation_fails(table, tmp_path, acuity, columns):
    template = table(schemas.SUBMISSION_SCHEMA, [("a", 3)]).select(*columns)
    with pytest.raises(CheckFailed):
        submission.export_predictions(
            table(f"{ID_COL} string, prediction int", [("a", acuity)]),
            template,
            str(tmp_path),
        )
    assert not (tmp_path / submission.EXPORT_DIR).exists()


def test_saved_predictor_reproduces_study_export(
    spark, odd_dir, routed, commonest_share, tmp_path
):
    metrics = {
        row[:2]: row.amount
        for row in study.run_study(
            spark, odd_dir, str(tmp_path), SMALL_TREE_SETTINGS
        ).collect()
    }
    assert (
        metrics["rows", "visits_test"]
        == sum(metrics["exported_tier", tier] for tier in "123")
        == len(routed)
    )
    assert metrics["cross_validation", "score"] >= commonest_share + 0.4
    assert (
        metrics["cross_validation", "errors"]
        == read_report(tmp_path, "total_errors")[0]["n_errors"]
    )
    assert read_log_strict(spark, str(tmp_path / "run_log")).count() == 1

    rerun_df = predictor.predict_with_saved(
        spark, odd_dir, str(tmp_path / "predictor"), str(tmp_path / "again")
    )
    assert_predictions_match_tiers(rerun_df.collect(), routed, LABEL_COL)
    assert read_exported_rows(tmp_path / "again") == read_exported_rows(tmp_path)

"""Tests for the run log and its analytics. The malformed log lines are synthetic test data."""

import json
import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_sorted_rows
from tierwise.jobs.dashboard import build_dashboard
from tierwise.jobs.ingest import ingest_run_log, write_run_log
from tierwise.plans import runs as run_queries
from tierwise.sources import run_log


def record(day: int, score: float, **extra_fields) -> str:
    return json.dumps(
        {"timestamp": f"2025-01-{day:02d}T10:00:00", "cv_score": score, **extra_fields}
    )


def read_log_records(log_dir) -> list[dict]:
    return [
        json.loads(line)
        for path in sorted(log_dir.glob("[!._]*"))
        for line in path.read_text().splitlines()
    ]


@pytest.fixture
def scores(table):
    return table("fold int, accuracy double", [(2, 1.0), (1, 2 / 3)])


def test_run_is_logged_as_single_line_with_rounded_scores(scores, tmp_path):
    run_log.log_run(
        run_log.build_run_record(scores, datetime(2025, 3, 9, 2, 30, 0, 999)),
        str(tmp_path / "log"),
    )
    assert read_log_records(tmp_path / "log") == [
        {
            "timestamp": "2025-03-09T02:30:00",
            "cv_score": 0.833333,
            "cv_std": 0.166667,
            "fold_scores": [0.666667, 1.0],
            "type": "cv_run",
            "status": "pending_keep_or_revert",
        }
    ]


def test_logging_preserves_existing_lines_and_is_idempotent_for_named_runs(
    spark, scores, tmp_path
):
    existing_log = tmp_path / "earlier.jsonl"
    existing_log.write_text(record(1, 0.5) + "\n")
    for name in ("nightly", "nightly", None):
        run_log.log_run(run_log.build_run_record(scores), str(tmp_path), name)
    assert existing_log.read_text() == record(1, 0.5) + "\n"
    assert collect_sorted_rows(
        run_log.read_log_strict(spark, str(tmp_path)), "cv_score"
    ) == [(0.5,), (0.833333,), (0.833333,)]


def test_write_run_log_rerun_appends_only_missing_records(spark, odd_dir, tmp_path):
    run_ids = collect_sorted_rows(
        write_run_log(spark, odd_dir, str(tmp_path)), "run_id"
    )
    deleted_part, *remaining_parts = sorted(tmp_path.glob("part-*"))
    original_contents = [part.read_bytes() for part in remaining_parts]
    deleted_part.unlink()
    assert (
        collect_sorted_rows(write_run_log(spark, odd_dir, str(tmp_path)), "run_id")
        == run_ids
    )
    assert [part.read_bytes() for part in remaining_parts] == original_contents


def test_builds_dashboard_from_single_log_file(spark, tmp_path):
    lines = [
        record(1, 0.5, type="cv_run"),
        record(3, 0.7, type="cv_run", fold_scores=[0.6, 0.8]),
        "",
        '{"timestamp": "2025-01-0',
        record(2, 0.9, type="cv_run"),
        record(4, 1.0, type="note"),
    ]
    (tmp_path / "log.jsonl").write_text("\n".join(lines))
    runs_df = build_dashboard(spark, str(tmp_path / "log.jsonl"), str(tmp_path))

    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)), *columns)

    assert collect_sorted_rows(runs_df, "run_num", "line_id", "is_best") == [
        (1, 1, False),
        (2, 5, True),
        (3, 2, False),
    ]
    assert read_output("headline", "n_runs", "best_score", "latest_score") == [
        (3, 0.9, 0.7)
    ]
    assert read_output("headline", "latest_delta_label") == [("-0.2000",)]
    assert read_output("latest_folds", "fold_label", "fold_score") == [
        ("Fold 1", 0.6),
        ("Fold 2", 0.8),
    ]
    assert read_output("quarantine/run_log") == [
        (4, "log.jsonl", lines[3], "not a JSON object")
    ]


@pytest.mark.parametrize(("second", "n_runs"), [({}, 2), ({"type": None}, 0)])
def test_untyped_records_count_as_runs_only_if_no_record_has_type_field(
    spark, tmp_path, second, n_runs
):
    (tmp_path / "log.jsonl").write_text(
        record(1, 0.5) + "\n" + record(2, 0.6, **second)
    )
    assert build_dashboard(spark, str(tmp_path / "log.jsonl")).count() == n_runs


def test_missing_log_returns_empty_tables(spark, tmp_path):
    missing_path = str(tmp_path / "missing.jsonl")
    assert ingest_run_log(spark, missing_path).isEmpty()
    assert run_log.read_log_strict(spark, missing_path).isEmpty()
    assert build_dashboard(spark, missing_path, str(tmp_path)).isEmpty()
    assert spark.read.parquet(str(tmp_path / "headline")).isEmpty()


def test_stored_records_serialize_to_strict_json(spark, odd_dir):
    def finite_or_none(value):
        return value if value is not None and math.isfinite(value) else None

    expected = {
        row["run_id"]: {
            "run_id": row["run_id"],
            "timestamp": row["logged_at"].isoformat(timespec="seconds"),
            "cv_score": finite_or_none(row["cv_score"]),
            "cv_std": finite_or_none(row["cv_std"]),
            "fold_scores": row["fold_scores"]
            and list(map(finite_or_none, row["fold_scores"])),
            "type": row["run_type"],
            "status": row["run_status"],
        }
        for row in pq.read_table(f"{odd_dir}/experiment_runs.parquet").to_pylist()
    }
    lines = run_queries.run_json_lines(spark, odd_dir).collect()
    assert {row.run_id: json.loads(row.line_text) for row in lines} == expected


def test_formatted_labels_match_summary_metrics(spark, odd_dir):
    labels = {
        row.experiment_id: row
        for row in run_queries.run_summary_labels(spark, odd_dir).collect()
    }
    summaries = run_queries.run_summary(spark, odd_dir).collect()
    assert len(labels) == len(summaries)
    for row in summaries:
        label_row = labels[row.experiment_id]
        assert label_row.n_runs_label == f"{row.n_runs:,}"
        assert (
            label_row.latest_delta_label is None
            or label_row.latest_delta_label[0] in "+-"
        )
        for name in ("best_score", "latest_score", "latest_delta"):
            label = label_row[f"{name}_label"]
            assert (label and float(label)) == pytest.approx(row[name], abs=0.000051)
            assert label is None or len(label.partition(".")[2]) == 4

"""Streaming jobs give the same result regardless of arrival order, batching and restarts.

The visits, complaints and malformed log lines here are synthetic test data.
"""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import collect_sorted_rows
from tests.samples import DST_GAP_TIME, write_tables
from tierwise.jobs.predictor import load_predictor, train_predictor
from tierwise.models.settings import DEFAULT_SETTINGS
from tierwise.operators.checks import check_predictions
from tierwise.plans.inputs import InputTables
from tierwise.plans.runs import run_summary
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.session import get_checkpoint_dir
from tierwise.sources import schemas
from tierwise.sources.versioned import VersionedFolders
from tierwise.streaming import lookup, runs, visits
from tierwise.streaming.runner import StreamSchedule

ONE_FILE_PER_BATCH = StreamSchedule(files_per_batch=1)
TRAIN_VISITS = {
    "t1": ("cut", 4),
    "t2": ("red eye", 1),
    "t3": ("red eye", 2),
    "t4": ("cut", 4),
    "t5": ("cut", 0),
}


def write_input_files(df, path, n_files: int = 1) -> str:
    df.repartition(n_files).write.mode("append").parquet(str(path))
    return str(path)


@pytest.fixture
def input_dir(data_dir, tmp_path) -> str:
    return write_tables(
        data_dir,
        tmp_path / "input",
        visits_train=[
            {ID_COL: visit_id, LABEL_COL: label}
            for visit_id, (_, label) in TRAIN_VISITS.items()
        ],
        chief_complaints=[
            {ID_COL: visit_id, TEXT_COL: text}
            for visit_id, (text, _) in TRAIN_VISITS.items()
        ]
        * 2,
    )


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that fails a job just before or after it commits a batch's output, so Spark replays the batch."""
    original_finish = VersionedFolders.finish

    def run_with_crash(job, after_commit: bool) -> None:
        def failing_finish(self, version):
            if after_commit:
                original_finish(self, version)
            raise InterruptedError

        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(VersionedFolders, "finish", failing_finish)
            job()

    return run_with_crash


def test_experiment_metrics_match_batch_query_after_crashes(
    spark, odd_dir, tmp_path, crash
):
    records_dir = write_input_files(
        InputTables(spark, odd_dir).experiment_runs, tmp_path / "records", n_files=3
    )

    def run_job():
        return runs.track_experiments(
            spark, records_dir, str(tmp_path / "out"), ONE_FILE_PER_BATCH
        )

    crash(run_job, after_commit=True)
    crash(run_job, after_commit=False)
    assert collect_sorted_rows(run_job()) == collect_sorted_rows(
        run_summary(spark, odd_dir)
    )


def test_run_log_tracker_reads_new_files_and_orders_late_records_by_event_time(
    spark, tmp_path
):
    log_dir = tmp_path / "log"
    output_dir = tmp_path / "out"
    log_dir.mkdir()

    def make_log_line(day: int, score: float, record_type: str = "cv_run") -> str:
        return (
            json.dumps(
                {
                    "timestamp": f"2025-01-0{day}T00:00:00",
                    "cv_score": score,
                    "type": record_type,
                }
            )
            + "\n"
        )

    def collect_metrics() -> list[tuple]:
        return collect_sorted_rows(
            runs.track_run_log(spark, str(log_dir), str(output_dir))
        )

    assert collect_metrics() == [(0, 0, 0, None, None, None, None)]
    (log_dir / "a.jsonl").write_text(
        make_log_line(1, 0.25) + "\ncut off {\n" + make_log_line(5, 0.5)
    )
    assert collect_metrics() == [(2, 1, 2, 0.5, datetime(2025, 1, 5), 0.5, 0.25)]
    (log_dir / "b.jsonl").write_text(
        make_log_line(3, 1.0) + make_log_line(9, 2.0, "note")
    )
    assert collect_metrics() == [(4, 1, 3, 1.0, datetime(2025, 1, 5), 0.5, -0.5)]
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine" / "*")), "line_text"
    ) == [("cut off {",)]


def test_conflicting_label_sets_lookup_acuity_to_null(
    spark, table, input_dir, tmp_path, crash
):
    def write_visits(*visit_ids: str) -> None:
        write_input_files(
            table(
                f"{ID_COL} string, {LABEL_COL} int",
                [(visit_id, TRAIN_VISITS[visit_id][1]) for visit_id in visit_ids],
            ),
            tmp_path / "visits",
        )

    def run_job():
        return lookup.maintain_lookup(
            spark, input_dir, str(tmp_path / "visits"), str(tmp_path / "out")
        )

    write_visits("t1", "t2", "t5")
    assert collect_sorted_rows(run_job()) == [
        ("cut", 1, 1, 1, 4),
        ("red eye", 1, 1, 1, 1),
    ]
    write_visits("t3", "t4")
    crash(run_job, after_commit=True)
    assert collect_sorted_rows(run_job()) == [
        ("cut", 2, 1, 1, 4),
        ("red eye", 2, 2, 2, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "bad_labels" / "*"))
    ) == [("t5", 0)]


def test_late_and_duplicate_complaints_are_counted_once_by_event_date(
    spark, table, input_dir, tmp_path, crash
):
    def write_complaints(*rows: tuple) -> None:
        write_input_files(
            table(
                schemas.COMPLAINTS_SCHEMA,
                [(visit_id, text, None, time) for visit_id, text, time in rows],
            ),
            tmp_path / "in",
        )

    def run_job():
        return lookup.watch_daily_coverage(
            spark, input_dir, str(tmp_path / "in"), str(tmp_path / "out")
        )

    late_evening = datetime(2025, 12, 31, 23, 59, 59)
    write_complaints(
        ("a", "cut", DST_GAP_TIME),
        ("b", "red eye", late_evening),
        ("t5", "cut", late_evening),
        ("c", "cut", None),
    )
    run_job()
    write_complaints(("a", "cut", DST_GAP_TIME), ("d", None, DST_GAP_TIME))
    crash(run_job, after_commit=True)
    write_complaints(("d", None, DST_GAP_TIME))
    dst_date = date(2025, 3, 9)
    year_end_date = date(2025, 12, 31)
    assert collect_sorted_rows(run_job()) == [
        (dst_date, 1, 1, 0.5),
        (dst_date, 3, 1, 0.5),
        (year_end_date, 2, 1, 1),
    ]


def test_stream_join_keeps_unmatched_rows_from_both_sides_across_restarts(
    spark, table, input_dir, tmp_path, crash
):
    def write_arrivals(visit_ids: str, complaints: dict) -> None:
        write_input_files(
            table(f"{ID_COL} string", [(visit_id,) for visit_id in visit_ids]),
            tmp_path / "visits",
        )
        rows = [(visit_id, text, None, None) for visit_id, text in complaints.items()]
        write_input_files(
            table(schemas.COMPLAINTS_SCHEMA, rows * 2), tmp_path / "complaints"
        )

    def run_job():
        paths = [str(tmp_path / name) for name in ("visits", "complaints", "out")]
        return visits.route_arrivals(
            spark, input_dir, *paths, StreamSchedule(partitions=2)
        )

    write_arrivals("abx", {"a": "cut", "c": None, "y": "cut"})
    assert collect_sorted_rows(run_job(), ID_COL, "tier", "lookup_acuity") == [
        ("a", 1, 4)
    ]
    write_arrivals("c", {"a": "cut", "b": "red eye"})
    crash(run_job, after_commit=True)
    assert collect_sorted_rows(run_job(), ID_COL, "tier", "lookup_acuity") == [
        ("a", 1, 4),
        ("b", 2, None),
        ("c", 3, None),
    ]
    assert {
        path.name for path in (tmp_path / "out" / "progress" / "state").glob("*/[0-9]*")
    } == {"0", "1"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.slow
def test_streaming_predictions_match_batch_predictions(
    spark, odd_dir, tmp_path, crash, monkeypatch
):
    model_dir = str(tmp_path / "model")
    inputs = InputTables(spark, odd_dir)
    train_predictor(
        spark,
        odd_dir,
        model_dir,
        DEFAULT_SETTINGS.with_general(max_rounds=1).with_specialist(max_rounds=1),
    )
    arrivals_dir = write_input_files(inputs.visits_test, tmp_path / "visits", n_files=2)

    def run_job():
        return visits.predict_arrivals(
            spark,
            odd_dir,
            model_dir,
            arrivals_dir,
            str(tmp_path / "out"),
            ONE_FILE_PER_BATCH,
        )

    def record_scratch_dirs_and_check(*args, **kwargs):
        scratch_dirs_per_batch.append(set(Path(get_checkpoint_dir(spark)).glob("*/*/")))
        return check_predictions(*args, **kwargs)

    crash(run_job, after_commit=True)
    scratch_dirs_per_batch = []
    monkeypatch.setattr(visits, "check_predictions", record_scratch_dirs_and_check)
    streamed_rows = collect_sorted_rows(run_job())
    first_batch_dirs, second_batch_dirs = scratch_dirs_per_batch
    assert not any(path.exists() for path in second_batch_dirs - first_batch_dirs)
    assert streamed_rows == collect_sorted_rows(
        load_predictor(spark, model_dir).transform(inputs.enriched(inputs.visits_test))
    )

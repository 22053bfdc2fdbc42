"""Tests for ingesting and upserting deliveries. All visits and malformed lines are synthetic test data."""

import pytest

from tests.comparison import collect_sorted_rows
from tests.samples import make_delivery_rows, make_visit_line, write_tables
from tierwise.jobs import deliveries, ingest
from tierwise.operators import lookup, merge
from tierwise.plans.routing import lookup_table
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.sources.versioned import VersionedTable

STORED_VISITS = {
    "a": ("cough", 4),
    "b": ("cough", 5),
    "c": ("rash", 5),
    "d": ("burn", 2),
}


@pytest.fixture
def deliver(data_dir, tmp_path):
    """Return a function that writes an input directory with the base tables and a given delivery."""

    def write_input_dir(
        name: str, visits: dict[str, int], complaints: dict[str, str]
    ) -> str:
        return write_tables(
            data_dir,
            tmp_path / name,
            visits_train=[
                {ID_COL: key, LABEL_COL: label, "spo2": 97.0}
                for key, (_, label) in STORED_VISITS.items()
            ],
            chief_complaints=[
                {ID_COL: key, TEXT_COL: text}
                for key, (text, _) in STORED_VISITS.items()
            ]
            * 2,
            visit_csv_lines=make_delivery_rows(
                *(
                    make_visit_line(**{ID_COL: key, LABEL_COL: label})
                    for key, label in visits.items()
                )
            ),
            complaint_csv_lines=make_delivery_rows(
                *(f"{key},{text},desk," for key, text in complaints.items())
            ),
        )

    return write_input_dir


def read_stored_lookup(spark, store_dir) -> list[tuple]:
    entries_df = VersionedTable(
        spark, str(store_dir / "lookup"), lookup.get_entry_schema(), [TEXT_COL]
    ).read()
    return collect_sorted_rows(entries_df, TEXT_COL, "lookup_label", "n_rows")


def test_csv_ingest_is_idempotent_and_quarantines_invalid_rows(spark, tmp_path):
    (tmp_path / "complaint_csv").mkdir()
    lines = [
        f"{ID_COL},{TEXT_COL},entry_channel,recorded_at",
        'a," x,""y"" ",desk,soon',
        'b,"open,desk,',
        "c,short",
        "NA,x,,",
    ]
    (tmp_path / "complaint_csv" / "day1.csv").write_text("\r\n".join(lines))
    for _ in range(2):
        ingested_df = ingest.ingest_complaints(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert collect_sorted_rows(ingested_df) == [(2, "a", ' x,"y" ', "desk", None)]
    assert collect_sorted_rows(
        spark.read.parquet(
            str(tmp_path / "out" / "quarantine" / "delivered_complaints")
        )
    ) == [
        (3, "day1.csv", lines[2], "broken quoting"),
        (4, "day1.csv", lines[3], "wrong number of fields"),
        (5, "day1.csv", lines[4], f"missing {ID_COL}"),
    ]


def test_visit_upsert_replaces_entire_rows_and_accumulates_deliveries(
    spark, deliver, tmp_path
):
    store_dir = tmp_path / "store"
    deliveries.upsert_training_visits(
        spark, deliver("first", {"a": 1, "b": 7, "e": 3}, {}), str(store_dir)
    )
    merged_df = deliveries.upsert_training_visits(
        spark, deliver("second", {"e": 2, "f": 3}, {}), str(store_dir)
    )
    assert collect_sorted_rows(
        merged_df, ID_COL, "merge_action", LABEL_COL, "spo2"
    ) == [
        ("a", "kept", 1, None),
        ("b", "kept", 5, 97.0),
        ("c", "kept", 5, 97.0),
        ("d", "kept", 2, 97.0),
        ("e", "updated", 2, None),
        ("f", "inserted", 3, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(store_dir / "quarantine" / "visits_train" / "1")),
        "reason",
    ) == [("bad label",)]


def test_complaint_upsert_is_idempotent(spark, deliver, tmp_path):
    input_dir = deliver("input", {}, {"a": "cough", "b": "NA", "e": "cut"})
    first_run, second_run = (
        collect_sorted_rows(
            deliveries.upsert_complaints(spark, input_dir, str(tmp_path / "store"))
        )
        for _ in range(2)
    )
    assert [row[3] for row in first_run] == [
        "kept",
        "updated",
        "kept",
        "kept",
        "inserted",
    ]
    assert second_run == [(*row[:3], "kept") for row in first_run]


def test_downstream_jobs_read_rows_upserted_into_input_dir(spark, deliver):
    input_dir = deliver("input", {"b": 4, "e": 1}, {"c": "itch", "e": "burn"})
    deliveries.upsert_training_visits(spark, input_dir, input_dir)
    deliveries.upsert_complaints(spark, input_dir, input_dir)
    assert collect_sorted_rows(lookup_table(spark, input_dir)) == [
        ("cough", 4, 2),
        ("itch", 5, 1),
    ]


def test_lookup_refresh_recovers_from_interruption_and_applies_delivery_once(
    spark, deliver, tmp_path, monkeypatch
):
    input_dir = deliver("input", {"b": 4, "e": 1}, {"c": "itch", "e": "burn"})
    store_dir = tmp_path / "store"

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(merge, "updated_entries", raise_interrupted)
        deliveries.refresh_lookup(spark, input_dir, str(store_dir))
    assert read_stored_lookup(spark, store_dir) == [
        ("burn", 2, 1),
        ("cough", None, 2),
        ("rash", 5, 1),
    ]

    tier_changes = collect_sorted_rows(
        deliveries.refresh_lookup(spark, input_dir, str(store_dir)),
        TEXT_COL,
        "old_tier",
        "new_tier",
    )
    assert tier_changes == [
        ("burn", 1, 2),
        ("cough", 2, 1),
        ("itch", 3, 1),
        ("rash", 1, 3),
    ]
    assert deliveries.refresh_lookup(spark, input_dir, str(store_dir)).isEmpty()
    assert read_stored_lookup(spark, store_dir) == [
        ("burn", None, 2),
        ("cough", 4, 2),
        ("itch", 5, 1),
    ]

import json
import math

from tests.comparison import collect_sorted_rows
from tests.samples import NAN
from tierwise.jobs.profile import run_profile
from tierwise.operators import profile
from tierwise.roles import ID_COL, LABEL_COL


def test_majority_class_tie_resolves_to_lowest_label(table):
    df = table(f"{LABEL_COL} int", [(4,), (4,), (2,), (2,), (9,), (None,)])
    distribution = profile.compute_class_distribution(df, LABEL_COL)
    assert collect_sorted_rows(distribution) == [
        (2, 2, 0.4, True),
        (4, 2, 0.4, False),
        (9, 1, 0.2, False),
    ]


def test_only_null_and_nan_count_as_missing(table):
    df = table(
        "b double, `a.x` string, c int",
        [(NAN, "", -1), (None, "NA", 0), (-0.0, None, 0), (0.0, None, 0)],
    )
    assert collect_sorted_rows(profile.compute_missing_rates(df)) == [
        ("a.x", 1, 2, 0.5),
        ("b", 2, 2, 0.5),
        ("c", 3, 0, 0.0),
    ]
    column_stats = collect_sorted_rows(
        profile.describe_columns(df),
        "column_name",
        "column_role",
        "n_missing",
        "n_distinct",
    )
    assert column_stats == [
        ("a.x", "category", 2, 2),
        ("b", "numeric", 2, 1),
        ("c", "numeric", 0, 2),
    ]


def test_infinite_values_fall_into_first_and_last_bins(table):
    values = [
        (1, -math.inf),
        (1, 0.0),
        (1, 5.0),
        (1, 15.0),
        (1, math.inf),
        (2, math.inf),
        (2, -math.inf),
        (2, NAN),
    ]
    bins = profile.compute_class_histograms(
        table(f"{LABEL_COL} int, v double", values), ["v"], [1, 2]
    )
    assert collect_sorted_rows(bins.filter("n_rows > 0").drop("column_name")) == [
        (1, 1, 0.0, 1.0, 2),
        (1, 6, 5.0, 6.0, 1),
        (1, 15, 14.0, 15.0, 2),
        (2, 1, None, None, 1),
        (2, 15, None, None, 1),
    ]


def test_histograms_include_maximum_and_widen_constant_range(table):
    df = table(
        f"{LABEL_COL} int, v double",
        [(1, 0.0), (1, 10.0), (1, NAN), (2, 7.0), (3, None)],
    )
    bins = profile.compute_class_histograms(df, ["v"], [1, 2, 3]).collect()
    assert len(bins) == 30
    assert {
        (row[LABEL_COL], row.bin_num): row.n_rows for row in bins if row.n_rows
    } == {(1, 1): 1, (1, 15): 1, (2, 8): 1}
    constant_bins = [row for row in bins if row[LABEL_COL] == 2]
    assert (
        min(row.bin_low for row in constant_bins),
        max(row.bin_high for row in constant_bins),
    ) == (6.5, 7.5)


def test_profile_job_writes_report_and_examples(spark, data_dir, tmp_path):
    profile_df = run_profile(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "profile"))
    ) == collect_sorted_rows(profile_df)
    first_ids = [
        row[ID_COL]
        for row in json.loads((tmp_path / "reports" / "first_visits.json").read_text())
    ]
    assert first_ids == sorted(first_ids) and len(first_ids) == 3
    examples = json.loads(
        (tmp_path / "reports" / "example_complaints.json").read_text()
    )
    assert [row[LABEL_COL] for row in examples] == sorted([1, 2, 3, 4, 5] * 3)

import math
import random
import statistics

import pytest

from tests.samples import NAN
from tierwise.operators import medians, ordering

_random = random.Random(7)
COLUMNS = {
    "even": [1.0, 2.0, 3.0, 4.0, None, NAN],
    "single": [-7.5],
    "absent": [None, NAN],
    "zeros": [-0.0, 0.0, 0.0, 5e-324, -5e-324],
    "around_zero": [-2.0, -1.0, 1.0, 3.0],
    "infinite": [-math.inf, 1.0, math.inf, math.inf, math.inf],
    "rounded": [float(round(_random.gauss(80, 15))) for _ in range(3_000)],
    "continuous": [_random.gauss(-3, 1) for _ in range(3_001)],
    "crowded": [1e9 + _random.random() for _ in range(3_000)],
    "one_third_equal": [36.6] * 1_000
    + [36.6 + _random.gauss(0.01, 0.01) for _ in range(2_000)],
    "every_magnitude": [
        _random.choice((-1, 1)) * 10 ** _random.uniform(-300, 300) for _ in range(500)
    ],
}


def drop_missing(values):
    return [value for value in values if value is not None and not math.isnan(value)]


def reference_median(values):
    return statistics.median(drop_missing(values)) if drop_missing(values) else None


@pytest.fixture(scope="module")
def padded():
    n_rows = max(map(len, COLUMNS.values()))
    return {
        name: values + [None] * (n_rows - len(values))
        for name, values in COLUMNS.items()
    }


@pytest.fixture(scope="module")
def rows(table, padded):
    schema = "fold int, " + ", ".join(f"{name} double" for name in padded)
    return table(
        schema,
        [(index % 3 + 1, *row) for index, row in enumerate(zip(*padded.values()))],
    ).repartition(4)


@pytest.mark.parametrize("small_group_rows", [10**6, 10])
def test_exact_medians_match_reference(rows, padded, monkeypatch, small_group_rows):
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", small_group_rows)
    assert medians.compute_exact_medians(rows, list(padded)) == {
        name: (
            len(drop_missing(values)),
            len(values) - len(drop_missing(values)),
            reference_median(values),
        )
        for name, values in padded.items()
    }


def test_out_of_fold_medians_exclude_held_out_rows(rows, padded):
    assert medians.compute_out_of_fold_medians(rows, list(padded), 3) == {
        fold: {
            name: reference_median(
                [value for index, value in enumerate(values) if index % 3 + 1 != fold]
            )
            for name, values in padded.items()
        }
        for fold in (1, 2, 3)
    }


def test_averaging_middle_values_does_not_overflow(table):
    df = table("large double, whole int", [(1.5e308, 2**31 - 1), (1.7e308, 2**31 - 2)])
    actual = medians.compute_exact_medians(df, df.columns)
    assert (actual["large"].value, actual["whole"].value) == (
        pytest.approx(1.6e308),
        2**31 - 1.5,
    )


def test_approximate_medians_are_within_rank_tolerance(rows):
    estimates = medians.build_approximate_median_table(rows, list(COLUMNS)).collect()
    assert {row.column_name for row in estimates} == set(COLUMNS)
    for name, n_values, estimate in estimates:
        values = drop_missing(COLUMNS[name])
        assert n_values == len(values)
        assert (estimate in values) if values else (estimate is None)
        assert sum(value < estimate for value in values) <= 0.501 * n_values + 1
        assert sum(value > estimate for value in values) <= 0.501 * n_values + 1


def test_empty_table_returns_null_medians(table):
    empty_df = table("spo2 double", [])
    assert medians.build_median_table(empty_df, ["spo2"]).collect() == [
        ("spo2", 0, 0, None)
    ]
    assert medians.build_approximate_median_table(empty_df, ["spo2"]).collect() == [
        ("spo2", 0, None)
    ]

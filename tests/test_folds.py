import hashlib
from collections import Counter

import pytest

from tests.comparison import collect_sorted_rows
from tests.samples import write_tables
from tierwise.operators import folds, labels
from tierwise.plans.baseline import fold_sizes
from tierwise.roles import ID_COL, LABEL_COL

SCHEMA = f"{ID_COL} string, {LABEL_COL} int"


@pytest.mark.parametrize(("n_folds", "seed", "n_partitions"), [(5, 42, 1), (3, 7, 6)])
def test_folds_are_assigned_round_robin_in_hash_order(
    table, n_folds, seed, n_partitions
):
    valid_rows = [(f"é{n}", 3 if n % 2 else n % 5 + 1) for n in range(6_000)]
    visits = table(
        SCHEMA, [*valid_rows, ("none", None), ("low", 0), ("high", 6)]
    ).repartition(n_partitions)
    sorted_rows = sorted(
        valid_rows,
        key=lambda row: (row[1], hashlib.md5(f"{seed}:{row[0]}".encode()).hexdigest()),
    )
    expected = [(*row, index % n_folds + 1) for index, row in enumerate(sorted_rows)]
    assert collect_sorted_rows(folds.assign_folds(visits, n_folds, seed)) == sorted(
        expected
    )


def test_round_robin_assignment_continues_across_classes(table):
    folds_df = folds.assign_folds(
        table(SCHEMA, [(str(n), n % 2 + 1) for n in range(14)])
    )
    assert Counter(row.fold for row in folds_df.collect()) == {
        1: 3,
        2: 3,
        3: 3,
        4: 3,
        5: 2,
    }


def test_split_is_disjoint_and_drops_fold_column(table):
    train_df, valid_df = folds.split_fold(
        table(f"{ID_COL} string, fold int", [("a", 1), ("b", 2), ("c", 3)]), 2
    )
    assert (collect_sorted_rows(train_df), collect_sorted_rows(valid_df)) == (
        [("a",), ("c",)],
        [("b",)],
    )


def test_fold_sizes_lists_every_fold_for_class_with_fewer_rows_than_folds(
    spark, data_dir, tmp_path
):
    input_dir = write_tables(
        data_dir,
        tmp_path,
        visits_train=[{ID_COL: "a", LABEL_COL: 1}, {ID_COL: "b", LABEL_COL: 1}],
    )
    assert collect_sorted_rows(fold_sizes(spark, input_dir)) == [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 1, 2, 0),
        (4, 1, 2, 0),
        (5, 1, 2, 0),
    ]


def test_rejects_single_fold(table):
    with pytest.raises(ValueError, match="two folds"):
        folds.assign_folds(table(SCHEMA, []), n_folds=1)


def test_class_weights_balance_observed_classes(table):
    visits = table(
        SCHEMA, [("a", 1), ("b", 1), ("c", 1), ("d", 5), ("e", None), ("f", 9)]
    )
    weighted_df = labels.with_class_weights(visits)
    assert collect_sorted_rows(weighted_df, "class_index", "weight") == [
        (0, 2 / 3)
    ] * 3 + [(4, 2.0)]
    assert collect_sorted_rows(labels.filter_invalid_labels(visits), ID_COL) == [
        ("e",),
        ("f",),
    ]

"""Operators return complete results and keep partitions balanced when a hot key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, row_number, spark_partition_id, when

from tests.comparison import assert_same_rows, run_sql
from tierwise import plans, specs
from tierwise.operators import categories, joins, ordering
from tierwise.session import setting

N_ROWS = 12_000


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing, since a large table would not have such small partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have the key ``hot`` and another third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 500).cast("string")
    )
    return spark.range(N_ROWS).withColumns(
        {"key": key, "score": when(row_id % 7 != 0, F.hash(row_id) % 1_000)}
    )


def max_partition_fraction(df) -> float:
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] / N_ROWS
    )


def test_salted_join_matches_plain_join_and_splits_hot_keys(
    skewed, table, uncoalesced, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    lookup_df = table(
        "key string, answer int",
        [("hot", -1), *((str(n), n) for n in range(0, 600, 2))],
    )
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], "id").checkpoint()
    assert_same_rows(
        joined_df.toArrow(), skewed.join(lookup_df, "key", "left").toArrow()
    )
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize(
    ("limit", "is_salted"), [(joins.BROADCAST_BYTES, False), (1_000, True)]
)
def test_table_is_broadcast_only_if_measured_size_is_within_threshold(
    skewed, table, monkeypatch, capsys, limit, is_salted
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    lookup_table = joins.KeyedTable.build(
        table("key string, answer int", [("x" * 2_000, 1)]), ["key"]
    )
    lookup_table.attach(skewed, "id").explain()
    assert lookup_table.n_bytes > 2_000
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_salted


@pytest.mark.parametrize("group_by", [["key"], []])
def test_sliced_windows_match_native_windows(skewed, uncoalesced, group_by):
    order_by = [desc("score"), "id"]
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    native_columns = {
        "place": row_number().over(window).cast("bigint"),
        "total": F.sum("id").over(window),
        "before": lag("score").over(window),
        "best_before": F.max("id").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "best": F.max("score").over(Window.partitionBy(*group_by)),
    }
    sliced_columns = {
        "place": ordering.row_number(),
        "total": ordering.running_total("id"),
        "before": ordering.lag("score"),
        "best_before": ordering.preceding_max("id"),
        "best": ordering.group_max("score"),
    }
    result = ordering.with_window_columns(skewed, sliced_columns, order_by, group_by)
    assert_same_rows(result.toArrow(), skewed.withColumns(native_columns).toArrow())


@pytest.mark.parametrize(
    "name",
    [
        "cascade_route",
        "ambiguous_visits",
        "frequency_encode",
        "lookup_oof_predictions",
        "lookup_errors_by_complaint",
        "run_history",
        "run_keep_or_revert",
    ],
)
def test_query_results_are_unchanged_without_small_table_optimisations(
    spark, odd_dir, uncoalesced, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(categories, "INLINE_BYTES", 2_500)
    result = plans.get_query_catalogue()[name](spark, odd_dir)
    assert_same_rows(
        result.toArrow(), run_sql(specs.load("tierwise.plans", name), odd_dir)
    )

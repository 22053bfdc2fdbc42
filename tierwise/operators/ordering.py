"""Window functions that scale to arbitrarily large groups.

A standard window sorts each group in a single task. Here the input is range-partitioned, so a large
group spans many partitions. The window is evaluated per partition, then adjusted with a small
carry-over value derived from the group's other partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tierwise.session import materialize

# Range partitioning is not worth the overhead for groups known to be at most this size.
SMALL_GROUP_ROWS = 1_000_000


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into three steps so it can be evaluated per range partition."""

    # Partial aggregate of a group's rows within one partition.
    summary: Column
    # Builds a partition's carry-over value from (partial aggregate, window over the group's partitions).
    carry: Callable[[Column, WindowSpec], Column]
    # Builds a row's result from (carry-over value or null, window within its partition).
    result: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_total(value: Column | str) -> WindowFunction:
    """Return the cumulative sum of ``value``, including the current row."""
    return WindowFunction(
        F.sum(value),
        lambda partial_agg, window: F.sum(partial_agg).over(_preceding_frame(window)),
        lambda carry, window: coalesce(carry, lit(0))
        + F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group."""
    return running_total(lit(1))


def lag(column: str) -> WindowFunction:
    """Return the previous row's value, or null for the first row."""
    return WindowFunction(
        max_by(column, "_position"),
        lambda partial_agg, window: F.lag(partial_agg).over(window),
        lambda carry, window: when(F.row_number().over(window) == 1, carry).otherwise(
            F.lag(column).over(window)
        ),
    )


def _max_over_frame(
    column: str, frame: Callable[[WindowSpec], WindowSpec]
) -> WindowFunction:
    return WindowFunction(
        F.max(column),
        lambda partial_agg, window: F.max(partial_agg).over(frame(window)),
        lambda carry, window: greatest(carry, F.max(column).over(frame(window))),
    )


def preceding_max(column: str) -> WindowFunction:
    """Return the maximum over the group's preceding rows."""
    return _max_over_frame(column, _preceding_frame)


def group_max(column: str) -> WindowFunction:
    """Return the maximum over the entire group."""
    return _max_over_frame(column, _unbounded_frame)


def with_window_columns(
    df: DataFrame,
    columns: dict[str, WindowFunction],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add the window ``columns``, computed per group. ``order_by`` must be unique within each group.

    Pass ``max_group_rows`` only if the group size has a guaranteed upper bound.
    """
    if max_group_rows is not None and max_group_rows <= SMALL_GROUP_ROWS:
        group_window = Window.partitionBy(*group_by).orderBy(*order_by)
        return df.withColumns(
            {
                name: func.result(lit(None), group_window)
                for name, func in columns.items()
            }
        )

    # Range boundaries are randomly sampled, so materialize to give both reads the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    ).withColumn("_group", struct(lit(0).alias("_all"), *group_by))

    # Only groups that cross a partition boundary need carry-over values: at most two rows per partition.
    carry_window = Window.partitionBy("_group").orderBy("_slice")
    carry_df = (
        partitioned_df.groupBy("_slice", "_group")
        .agg(*(func.summary.alias(name) for name, func in columns.items()))
        .select(
            "_slice",
            "_group",
            F.count("*").over(_unbounded_frame(carry_window)).alias("_n_slices"),
            *(
                func.carry(col(name), carry_window).alias(f"_carried_{name}")
                for name, func in columns.items()
            ),
        )
        .filter("_n_slices > 1")
    )
    local_window = Window.partitionBy("_slice", *group_by).orderBy("_position")
    return partitioned_df.join(
        broadcast(carry_df), ["_slice", "_group"], "left"
    ).select(
        *df.columns,
        *(
            func.result(col(f"_carried_{name}"), local_window).alias(name)
            for name, func in columns.items()
        ),
    )


def get_top_n_rows(
    df: DataFrame,
    count: int,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    place: str,
) -> DataFrame:
    """Return the first ``count`` rows per group, with a 1-based row number in the column named by ``place``.

    Spark applies the group limit to each input partition before the shuffle, so large groups are safe.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(place, F.row_number().over(window)).filter(col(place) <= count)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row according to ``order_by``."""
    return get_top_n_rows(
        df, 1, [desc(name) for name in order_by], keys, "_place"
    ).drop("_place")

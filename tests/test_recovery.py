"""Tests that results do not depend on executor-local state."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tierwise import plans, specs


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["run_history", "lookup_errors_by_complaint", "cascade_route"]
)
def test_result_is_recomputed_after_executor_loss(spark, odd_dir, name):
    result = plans.get_query_catalogue()[name](spark, odd_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(
        result.toArrow(), run_sql(specs.load("tierwise.plans", name), odd_dir)
    )

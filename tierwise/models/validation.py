"""Cross-validation for any estimator. Unlike MLlib's CrossValidator, it returns the out-of-fold predictions."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierwise.operators.folds import split_fold
from tierwise.session import map_concurrently, materialize

_MAX_CONCURRENT_FITS = 6
_ROWS_PER_CORE = 500_000
# Narrow rows (about a dozen numeric columns) leave memory for more cached copies.
NARROW_ROWS_PER_CORE = 1_000_000


class Fold(NamedTuple):
    """The training and held-out rows for one cross-validation fold."""

    number: int
    fitting: DataFrame
    held_out: DataFrame


def choose_fit_parallelism(
    spark: SparkSession, n_rows: int, rows_per_core: int = _ROWS_PER_CORE
) -> int:
    """Return the number of fits to run concurrently on ``n_rows`` rows.

    Small fits leave cores idle. A large fit saturates the cluster, so running more would only add cached copies.
    """
    capacity = spark.sparkContext.defaultParallelism * rows_per_core
    return max(1, min(_MAX_CONCURRENT_FITS, capacity // max(n_rows, 1)))


def evaluate_folds(
    folds_df: DataFrame,
    evaluate: Callable[[Fold], DataFrame],
    rows_per_core: int = _ROWS_PER_CORE,
) -> DataFrame:
    """Run ``evaluate`` on each non-empty fold and union the materialized results, adding a ``fold`` column.

    ``folds_df`` is scanned repeatedly, so it should be materialized. ``rows_per_core`` limits fold concurrency.
    """
    spark = folds_df.sparkSession
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())

    def run_fold(fold_number: int) -> DataFrame:
        result = evaluate(Fold(fold_number, *split_fold(folds_df, fold_number)))
        return materialize(result).withColumn("fold", lit(fold_number))

    # Run one fold even for empty input, so the result has the expected schema.
    results = map_concurrently(
        spark,
        run_fold,
        sorted(fold_sizes) or [1],
        choose_fit_parallelism(spark, sum(fold_sizes.values()), rows_per_core),
    )
    return reduce(DataFrame.unionByName, results)


def out_of_fold_predictions(
    folds_df: DataFrame,
    estimator: Estimator | Callable[[Fold], Estimator],
    rows_per_core: int = _ROWS_PER_CORE,
) -> DataFrame:
    """Score each row with a model fitted on the other folds. The result includes the ``fold`` column.

    For early stopping or pre-fitted features, pass a factory function that builds each fold's estimator.
    """

    def predict_fold(fold: Fold) -> DataFrame:
        fold_estimator = (
            estimator if isinstance(estimator, Estimator) else estimator(fold)
        )
        return fold_estimator.fit(fold.fitting).transform(fold.held_out)

    return evaluate_folds(folds_df, predict_fold, rows_per_core)

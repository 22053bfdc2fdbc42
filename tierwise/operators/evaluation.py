"""Accuracy metrics and error analysis for a ``prediction`` column.

For pre-aggregated input, ``weight`` names the column that holds each group's row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tierwise.functions.columns import sum_or_zero
from tierwise.operators.ordering import row_number, with_window_columns
from tierwise.roles import VISIT_ROLES, Roles


def _is_error(roles: Roles) -> Column:
    return coalesce(col("prediction") != col(roles.label), lit(True))


def _count(weight: str | None, condition: Column | None = None) -> Column:
    row_weight = col(weight) if weight else lit(1)
    return sum_or_zero(row_weight if condition is None else when(condition, row_weight))


def with_error_flag(predictions: DataFrame, roles: Roles = VISIT_ROLES) -> DataFrame:
    """Add ``is_error``, which is true unless the prediction equals the label."""
    return predictions.withColumn("is_error", _is_error(roles))


def compute_accuracy(
    predictions: DataFrame,
    *group_columns: str,
    weight: str | None = None,
    roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Compute ``n_valid``, ``n_correct`` and ``accuracy``, per group or overall."""
    return (
        predictions.groupBy(*group_columns)
        .agg(
            _count(weight).alias("n_valid"),
            _count(weight, ~_is_error(roles)).alias("n_correct"),
        )
        .withColumn("accuracy", try_divide("n_correct", "n_valid"))
    )


def fold_scores(
    predictions: DataFrame, weight: str | None = None, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Compute each fold's accuracy, with the mean (unweighted) and population standard deviation across folds."""
    all_folds = Window.partitionBy()
    return compute_accuracy(predictions, "fold", weight=weight, roles=roles).select(
        "fold",
        (F.sum("n_valid").over(all_folds) - col("n_valid")).alias("n_train"),
        "n_valid",
        "n_correct",
        "accuracy",
        avg("accuracy").over(all_folds).alias("cv_score"),
        stddev_pop("accuracy").over(all_folds).alias("cv_std"),
    )


def errors_by_text(
    predictions: DataFrame, weight: str | None = None, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Return non-null texts with errors, ranked from 1 by descending ``n_errors`` and then by text."""
    n_errors = _count(weight, _is_error(roles) & isnotnull(roles.text))
    counts = (
        predictions.groupBy(roles.text)
        .agg(n_errors.alias("n_errors"), _count(weight).alias("n_rows"))
        .filter(col("n_errors") > 0)
    )
    return with_window_columns(
        counts, {"error_rank": row_number()}, [desc("n_errors"), roles.text]
    )


def confusion_pairs(
    predictions: DataFrame, weight: str | None = None, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Count misclassifications as ``n_errors`` for each observed (true, predicted) acuity pair."""
    return (
        predictions.filter(_is_error(roles))
        .groupBy(
            col(roles.label).alias("true_acuity"),
            col("prediction").alias("predicted_acuity"),
        )
        .agg(_count(weight).alias("n_errors"))
    )

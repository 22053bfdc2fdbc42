"""Data quality checks. Each returns its metrics as a DataFrame; strict checks raise on failure."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline_outer,
    isnull,
    lit,
    struct,
    when,
)

from tierwise.functions.columns import sum_or_zero
from tierwise.roles import VISIT_ROLES, Roles
from tierwise.session import create_small_dataframe


class CheckFailed(ValueError):
    """Raised when a strict check finds violations. The message includes the check's metrics."""


def _finalize_check(
    metrics: DataFrame, passed: Column, strict: bool, error_message: str
) -> DataFrame:
    metrics = metrics.withColumn("passed", passed)
    if not strict:
        return metrics
    row = metrics.first()
    if not row.passed:
        details = ", ".join(
            f"{name}={value}"
            for name, value in row.asDict().items()
            if name != "passed"
        )
        raise CheckFailed(f"{error_message}: {details}")
    return create_small_dataframe(metrics.sparkSession, [row], metrics.schema)


def check_label_range(
    visits: DataFrame, strict: bool = False, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Count null and out-of-range labels, and report the observed range."""
    label = col(roles.label)
    low = min(roles.labels)
    high = max(roles.labels)
    metrics = visits.agg(
        count("*").alias("n_rows"),
        count_if(label.isNull()).alias("n_null"),
        count_if(label < low).alias("n_below"),
        count_if(label > high).alias("n_above"),
        F.min(label).alias("min_label"),
        F.max(label).alias("max_label"),
    )
    passed = col("n_null") + col("n_below") + col("n_above") == 0
    return _finalize_check(
        metrics, passed, strict, f"Labels must lie between {low} and {high}"
    )


def check_predictions(
    predictions: DataFrame,
    column: str = "prediction",
    strict: bool = False,
    roles: Roles = VISIT_ROLES,
) -> DataFrame:
    """Count predictions that are unresolved (null) or not a valid label."""
    is_valid_label = col(column).isin(*roles.labels)
    metrics = predictions.agg(
        count("*").alias("n_rows"),
        count_if(isnull(column)).alias("n_unresolved"),
        count_if(~is_valid_label).alias("n_out_of_range"),
        count_if(is_valid_label).alias("n_valid"),
    )
    passed = col("n_valid") == col("n_rows")
    return _finalize_check(
        metrics, passed, strict, "Predictions are unresolved or out of range"
    )


def _count_rows_per_id(tables: dict[str, DataFrame], row_id: str) -> DataFrame:
    """Count rows per id, with one count column named after each table. Uses one shuffle and no join."""
    tagged_dfs = [
        table.select(row_id if row_id in table.columns else lit(None), lit(index)).toDF(
            "id", "source"
        )
        for index, table in enumerate(tables.values())
    ]
    counts = [
        count_if(col("source") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return reduce(DataFrame.union, tagged_dfs).groupBy("id").agg(*counts)


def check_against_template(
    export: DataFrame,
    template: DataFrame,
    strict: bool = False,
    roles: Roles = VISIT_ROLES,
) -> DataFrame:
    """Compare column names, column order and row counts. Unmatched ids are reported but do not fail the check."""
    metrics = _count_rows_per_id(
        {"export": export, "template": template}, roles.id
    ).agg(
        lit(export.columns == template.columns).alias("columns_match"),
        sum_or_zero("export").alias("n_export"),
        sum_or_zero("template").alias("n_template"),
        count_if(col("template") == 0).alias("n_only_export"),
        count_if(col("export") == 0).alias("n_only_template"),
    )
    passed = col("columns_match") & (col("n_export") == col("n_template"))
    return _finalize_check(
        metrics, passed, strict, "The export does not fit the template"
    )


def check_side_table_keys(
    side_tables: dict[str, DataFrame],
    train: DataFrame,
    test: DataFrame,
    roles: Roles = VISIT_ROLES,
) -> DataFrame:
    """Count duplicate ids, orphan ids and unmatched visits for each side table."""
    train_count = col("_train")
    test_count = col("_test")

    def build_metrics(name: str) -> Column:
        side_count = col(name)
        return struct(
            lit(name).alias("side_table"),
            sum_or_zero(side_count).alias("n_rows"),
            count_if(side_count > 0).alias("n_ids"),
            count_if(side_count > 1).alias("n_repeated_ids"),
            count_if((side_count > 0) & (train_count + test_count == 0)).alias(
                "n_orphan_ids"
            ),
            sum_or_zero(when(side_count == 0, train_count)).alias("n_train_unmatched"),
            sum_or_zero(when(side_count == 0, test_count)).alias("n_test_unmatched"),
        )

    return (
        _count_rows_per_id({"_train": train, "_test": test} | side_tables, roles.id)
        .agg(array(*map(build_metrics, side_tables)).alias("sides"))
        .select(inline_outer("sides"))
        .withColumn("is_unique", col("n_repeated_ids") == 0)
    )

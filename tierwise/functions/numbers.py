"""Missing-value handling, row-wise sums, and statistics over small arrays."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    coalesce,
    expr,
    lit,
    nanvl,
    sqrt,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from tierwise.functions.columns import named, quoted


def measured(value: Column) -> Column:
    """Cast to double, replacing NaN with null."""
    return nanvl(value.cast("double"), lit(None))


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def missing_to_null(field: StructField) -> Column:
    """Return the field's column, replacing NaN with null if it has a floating-point type."""
    value = named(field.name)
    return (
        nanvl(value, lit(None))
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value
    )


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine numeric and boolean columns into one array of doubles.

    Processing many columns as an array keeps the generated code small enough for the JVM to compile.
    """
    return expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )


def array_sum_skip_missing(values: Column) -> Column:
    """Sum an array, treating null and NaN as 0."""
    return aggregate(
        values, lit(0.0), lambda acc, x: acc + coalesce(measured(x), lit(0.0))
    )


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, or return null if it contains a null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty or contains a null."""
    return try_divide(array_sum(values), array_size(values))


def array_stddev_pop(values: Column, mean: Column) -> Column:
    """Return the population standard deviation of an array, given its ``mean``."""
    means = array_repeat(mean, array_size(values))
    return sqrt(array_mean(zip_with(values, means, lambda x, mu: (x - mu) * (x - mu))))

"""General helpers for building column expressions."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, from_json, lit


def quoted(name: str) -> str:
    """Escape a column name so that Spark reads it literally, even if it contains a dot or a backtick."""
    return (
        name
        if name.isascii() and name.isidentifier()
        else "`" + name.replace("`", "``") + "`"
    )


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping it if needed."""
    return col(quoted(name))


def collection_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to an array or map literal.

    Spark parses the JSON once, at planning time, whereas ``lit`` would make a JVM call for every element.
    """
    return from_json(lit(json.dumps(value)), data_type)


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression into the filter, once for every reference.
    Spark cannot do this with a generator's output. Select the result as a top-level column.
    """
    return explode(array(column))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row. The conditions must not be null."""
    return sum((condition.cast("int") for condition in conditions), lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))

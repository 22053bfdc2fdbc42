"""Column functions for the active entries of MLlib vectors. They run in the JVM and never densify a vector."""

from collections.abc import Callable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    from_json,
    lit,
    sequence,
    struct,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType


def active_values(vector: Column) -> Column:
    """Return all values of a dense vector, or the explicitly stored values of a sparse vector."""
    return unwrap_udt(vector)["values"]


def active_entries(vector: Column) -> Column:
    """Return the active entries of a vector as an array of ``(index, value)`` structs."""
    values = active_values(vector)
    indices = coalesce(
        unwrap_udt(vector)["indices"], sequence(lit(0), F.size(values) - 1)
    )
    return arrays_zip(indices.alias("index"), values.alias("value"))


def _to_vector(vector_struct: Column) -> Column:
    """Convert a struct to an MLlib vector through a JSON round trip.

    Spark has no cast to ``VectorUDT``, and ``array_to_vector`` only creates dense vectors. The JSON
    parser can build sparse vectors, at a cost proportional to the number of active entries.
    """
    wrapper_schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), wrapper_schema)[
        "vector"
    ]


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ``indices`` and ``values``. The indices must be in ascending order."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    return _to_vector(struct(*(value.alias(name) for name, value in fields.items())))


def map_active_values(vector: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each active value and return the resulting vector."""
    return _to_vector(
        unwrap_udt(vector).withField("values", transform(active_values(vector), func))
    )

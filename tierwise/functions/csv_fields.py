"""Strict validation and casting of CSV fields.

Spark's CSV reader tolerates malformed quoting, and its casts accept ``1d`` or padded numbers. Such lines
must be rejected when a delivery is ingested, so these expressions define exactly what is valid.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tierwise.functions.times import parse_time

# Field values that are read as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    simple_split = when(~line.contains('"'), split(line, ","))
    return simple_split.when(
        line.rlike(_VALID_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def unless_missing(field: Column) -> Column:
    """Return the field, or null if it is one of ``NULL_MARKERS``."""
    return when(~field.isin(*NULL_MARKERS), field)


def is_integer(field: Column) -> Column:
    """Return whether the field is an optionally signed integer of any length."""
    return field.rlike(_INTEGER_PATTERN)


def is_number(field: Column) -> Column:
    """Return whether the field is a decimal number, with an optional decimal point and exponent."""
    return field.rlike(_DECIMAL_PATTERN)


def try_cast_field(field: Column, data_type: DataType) -> Column:
    """Cast the field to ``data_type``, or return null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return field
    if isinstance(data_type, TimestampNTZType):
        return parse_time(field)
    value = field.try_cast(data_type.simpleString())
    if isinstance(data_type, IntegralType):
        return when(is_integer(field), value)
    return (
        when(is_number(field), value) if isinstance(data_type, NumericType) else value
    )

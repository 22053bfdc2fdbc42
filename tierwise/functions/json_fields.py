"""Strict parsing of JSON objects, where a type mismatch nulls only the affected column."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from tierwise.functions.columns import quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_TYPES = "BIGINT|DECIMAL|DOUBLE"


def parse_object(line: Column, keys: Iterable[str]) -> Column:
    """Parse the top-level ``keys`` into a struct of variants; null unless the line is exactly one JSON object.

    A missing key is SQL null, while a JSON null is a variant. ``from_json`` ignores anything after
    the first value, so the line is parsed as the first element of an array, followed by a hash-based
    sentinel that the line cannot forge. Trailing content keeps the sentinel from being the second element.
    """
    sentinel = xxhash64(line).cast("string")
    json_array = concat(lit("["), line, lit(',{"_end":'), sentinel, lit("}]"))
    fields_ddl = ", ".join(f"{quoted(key)} variant" for key in [*keys, "_end"])
    parsed = array(
        from_json(json_array, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)
    )
    valid = F.filter(
        parsed, lambda pair: get(pair, 1)["_end"].try_cast("string") == sentinel
    )
    return get(get(valid, 0), 0)


def as_string(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Return the variant as a double if it is a JSON number, otherwise null."""
    return when(
        schema_of_variant(value).rlike(f"^({_NUMBER_TYPES})"), value.try_cast("double")
    )


def as_number_list(value: Column) -> Column:
    """Return the variant as an array of doubles if it is a JSON array of only numbers and nulls, otherwise null."""
    return when(
        schema_of_variant(value).rlike(f"^ARRAY<({_NUMBER_TYPES}|VOID)"),
        value.try_cast("array<double>"),
    )

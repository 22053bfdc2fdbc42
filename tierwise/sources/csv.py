"""CSV support: I/O for well-formed files, line-by-line parsing of raw deliveries, and column type inference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    raise_error,
    regexp_replace,
    size,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from tierwise.functions import csv_fields
from tierwise.functions.columns import (
    collection_literal,
    with_pushdown_barrier,
    named,
    quoted,
)
from tierwise.functions.times import TIME_FORMAT
from tierwise.session import materialize_as_parquet
from tierwise.sources.lines import ParsedLines

# Quotes are escaped by doubling, backslashes are literal, and fields are never trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing or partial output."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, timestampNTZFormat=TIME_FORMAT
    ).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. Strings are preserved, including ids such as ``NA``."""
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path, schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read CSV files with headers, matching columns by name. Missing-value markers become null.

    Columns in ``schema`` are cast to their declared type; other columns' types are inferred from all their values.
    A malformed number fails the job; use :func:`parse_delivery` for files that may contain bad records.

    Files are normally split across tasks. A line break in a quoted field prevents splitting, so it raises an
    error unless ``multiline`` is set. Only in that case is each file parsed once by a single task, into Parquet.
    """
    quoted_lines = spark.read.text(path).filter(col("value").contains('"'))
    has_multiline_fields = (
        quoted_lines.filter(col("value").rlike(_UNCLOSED_QUOTE_PATTERN)).count() > 0
    )
    if has_multiline_fields and not multiline:
        raise ValueError(
            f"A quoted field in {path} holds a line break, or is never closed."
        )
    raw_df = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=has_multiline_fields,
        enforceSchema=False,
        mode="FAILFAST",
    ).csv(path)
    raw_df = materialize_as_parquet(raw_df) if has_multiline_fields else raw_df
    normalized_df = raw_df.withColumns(
        {name: csv_fields.unless_missing(named(name)) for name in raw_df.columns}
    )
    column_types = {field.name: field.dataType for field in schema}
    if undeclared_cols := [name for name in raw_df.columns if name not in column_types]:
        field_arrays_df = normalized_df.select(
            array(*map(quoted, undeclared_cols)).alias("fields")
        )
        for row in infer_types(field_arrays_df, undeclared_cols).collect():
            column_types[row.column_name] = DataType.fromDDL(row.inferred_type)
    return normalized_df.withColumns(
        {name: _cast_or_fail(name, column_types[name]) for name in raw_df.columns}
    )


def _cast_or_fail(name: str, data_type: DataType) -> Column:
    field = named(name)
    if not isinstance(data_type, NumericType):
        return field.try_cast(data_type)
    # DataFrame libraries write integers as floats (3.0) when a column contains nulls.
    numeric_str = (
        regexp_replace(field, r"\.0*$", "")
        if isinstance(data_type, IntegralType)
        else field
    )
    cast_error = raise_error(concat(lit(f"Malformed number in {name}: "), field))
    return when(
        field.isNotNull(),
        coalesce(csv_fields.try_cast_field(numeric_str, data_type), cast_error),
    )


def split_delivery_fields(lines: DataFrame, first_column: str) -> DataFrame:
    """Split each data line of a delivery into a ``fields`` array, which is null if the quoting is malformed.

    Blank lines and header lines (those starting with ``first_column``) are skipped.
    """
    line = col("line_text")
    fields = transform(csv_fields.split_fields(line), csv_fields.unless_missing)
    data_lines = lines.filter((trim(line) != "") & ~line.startswith(f"{first_column},"))
    return data_lines.withColumn("fields", with_pushdown_barrier(fields))


def parse_delivery(lines: DataFrame, schema: StructType) -> ParsedLines:
    """Parse the lines of a delivery into typed columns using ``schema``, whose first field is the id.

    A line is rejected for broken quoting, a wrong field count, a missing id or a malformed number.
    Any other malformed value, such as an invalid timestamp, becomes null.
    """
    id_col = schema.names[0]
    raw_values = {name: get("fields", index) for index, name in enumerate(schema.names)}
    typed_values = {
        field.name: csv_fields.try_cast_field(raw_values[field.name], field.dataType)
        for field in schema
    }
    reason = (
        when(isnull("fields"), "broken quoting")
        .when(size("fields") != len(schema), "wrong number of fields")
        .when(isnull(id_col), f"missing {id_col}")
    )
    for field in schema:
        if isinstance(field.dataType, NumericType):
            cast_failed = isnull(field.name) & isnotnull(raw_values[field.name])
            reason = reason.when(cast_failed, f"malformed number in {field.name}")
    typed_df = split_delivery_fields(lines, id_col).withColumns(typed_values)
    return ParsedLines(
        typed_df.withColumn("reason", with_pushdown_barrier(reason)).drop("fields")
    )


def infer_types(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer column types by counting the value categories at each position of the ``fields`` arrays.

    Any non-numeric value makes a column a string, and any null widens an integer column to double.
    Records whose field count does not match ``column_names`` are ignored.
    """
    field, position = col("field"), col("place")
    categories = ("n_missing", "n_integer", "n_decimal", "n_other")
    category = (
        when(field.isNull(), "n_missing")
        .when(csv_fields.is_integer(field), "n_integer")
        .when(csv_fields.is_number(field), "n_decimal")
        .otherwise("n_other")
    )
    categorized_df = (
        records.filter(size("fields") == len(column_names))
        .select(posexplode("fields").alias("place", "field"))
        .select(position, category.alias("kind"))
    )
    all_positions_df = records.sparkSession.range(
        0, len(column_names), numPartitions=1
    ).select(col("id").cast("int"))
    inferred_type = (
        when(col("n_other") > 0, "string")
        .when(col("n_decimal") + col("n_missing") > 0, "double")
        .otherwise("bigint")
    )
    return (
        categorized_df.unionByName(
            all_positions_df.toDF("place"), allowMissingColumns=True
        )
        .groupBy(position)
        .agg(*(count_if(col("kind") == name).alias(name) for name in categories))
        .select(
            collection_literal(list(column_names), "array<string>")[position].alias(
                "column_name"
            ),
            (position + 1).alias("field_number"),
            *categories,
            inferred_type.alias("inferred_type"),
        )
    )

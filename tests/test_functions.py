"""Tests for row-level functions. The malformed CSV and JSON lines are synthetic test data."""

import csv
import io
import math
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import DoubleType, IntegerType

from tests.samples import NAN, DST_GAP_TIME
from tierwise.functions import (
    columns,
    csv_fields,
    json_fields,
    numbers,
    text,
    times,
    vectors,
)


@pytest.fixture(scope="module")
def apply(table):
    def evaluate(function, values, data_type="string"):
        df = table(f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return evaluate


@pytest.fixture(scope="module")
def expect(apply):
    def assert_cases(function, cases: dict):
        assert dict(zip(cases, apply(function, cases))) == cases

    return assert_cases


def test_extracts_unigrams_and_bigrams_across_punctuation(expect):
    expect(
        lambda value: text.ngrams(text.tokenize(value), 2),
        {
            None: ["unknown"],
            "": [],
            "a ?": [],
            "Pain": ["pain"],
            "sore L\nknee, x_2": ["sore", "knee", "x_2", "sore knee", "knee x_2"],
            "CAFÉ cafés": ["café", "cafe", "café cafe"],
        },
    )


def test_extracts_ngrams_up_to_trigrams(expect):
    expected = ["aa", "bb", "cc", "aa bb", "bb cc", "aa bb cc"]
    expect(
        lambda value: text.ngrams(text.tokenize(value), 3),
        {"aa bb cc": expected, "aa": ["aa"]},
    )


def test_run_lengths_counts_consecutive_equal_values(apply):
    arrays = [[], ["a"], ["a", "b"], ["a", "a"], ["a", "b", "b", "b", "c", "d", "d"]]
    assert apply(text.run_lengths, arrays, "array<string>") == [
        list(Counter(values).items()) for values in arrays
    ]


def test_contains_pattern_is_case_insensitive_and_false_for_null(expect):
    expect(
        lambda value: text.contains_pattern(value, "œd[eè]me"),
        {"un ŒDÈME": True, "oedema": False, None: False},
    )


def test_handles_missing_and_infinite_numbers(apply):
    values = [1.5, NAN, None, math.inf]
    assert apply(numbers.measured, values, "double") == [1.5, None, None, math.inf]
    assert apply(numbers.finite, values, "double") == [1.5, None, None, None]
    assert apply(
        lambda value: numbers.array_sum_skip_missing(array(value, lit(1))),
        values[:3],
        "double",
    ) == [2.5, 1, 1]


def test_array_stddev_pop_computes_population_stddev(apply):
    arrays = [[0.8, 1.0], [0.5], [], None, [1.0, None]]
    stddevs = apply(
        lambda value: numbers.array_stddev_pop(value, numbers.array_mean(value)),
        arrays,
        "array<double>",
    )
    assert stddevs == [pytest.approx(0.1), 0, None, None, None]


def test_timestamps_are_parsed_strictly_without_timezone_conversion(apply, expect):
    invalid = [
        "2025-02-29T00:00:00",
        "2025-03-09T24:00:00",
        "2025-03-09 14:05:00",
        "2025-03-09T14:05:00Z",
        "2025-03-09",
    ]
    expect(
        times.parse_time, {"2025-03-09T02:30:00": DST_GAP_TIME} | dict.fromkeys(invalid)
    )
    formatted = apply(
        times.format_time,
        [DST_GAP_TIME, datetime(2025, 1, 2, 3, 4, 5, 999_999)],
        "timestamp_ntz",
    )
    assert formatted == ["2025-03-09T02:30:00", "2025-01-02T03:04:05"]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(',"\\ aé🤕\t', max_size=6), min_size=2, max_size=5),
        min_size=10,
        max_size=30,
    )
)
def test_split_fields_round_trips_csv_writer_output(apply, records):
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        assert apply(csv_fields.split_fields, buffer.getvalue().splitlines()) == records


def test_split_fields_returns_null_for_malformed_quoting(expect):
    expect(
        csv_fields.split_fields,
        dict.fromkeys(['a,"b', 'a"b,c', '"a"b,c', 'a, "b"', '"a""', None]),
    )


def test_split_fields_preserves_very_long_quoted_field(apply):
    long_field = 'he said "no", ' * 20_000
    assert apply(
        csv_fields.split_fields, ['id,"' + long_field.replace('"', '""') + '"']
    ) == [["id", long_field]]


def test_numeric_fields_are_cast_strictly(expect):
    malformed = dict.fromkeys(
        [" 1", "1\n", "1d", "0x1", "120/80", "37,4", "Infinity", "٣", "+", "."]
    )
    integers = {"+7": 7, "-2147483648": -(2**31), "2147483648": None, "1.0": None}
    expect(
        lambda value: csv_fields.try_cast_field(value, IntegerType()),
        integers | malformed,
    )
    expect(
        lambda value: csv_fields.try_cast_field(value, DoubleType()),
        {"5.": 5, "-.5": -0.5, "1E3": 1000} | malformed,
    )


def test_parse_object_requires_exactly_one_json_object(expect):
    valid = ['{"a": 1}', ' {"b": {"a": 2}} ', "{}", '{"a": 1, "_end": "x"}']
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1},{"_end":1}]',
        "[{}]",
        "null",
        "7",
        "{'a': 1}",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, '{"a": NaN}', '{"a": 1,}'], False
    )
    expect(lambda line: json_fields.parse_object(line, ["a"]).isNotNull(), cases)


@pytest.mark.parametrize(
    ("read", "accepted"),
    [
        (json_fields.as_number, {"1": 1.0, "0.25": 0.25, "-1e2": -100.0}),
        (json_fields.as_string, {'"1"': "1", '"\\u00e9"': "é"}),
        (
            json_fields.as_number_list,
            {"[]": [], "[1, null, 0.5]": [1.0, None, 0.5], "[null]": [None]},
        ),
    ],
)
def test_json_type_mismatch_returns_null(apply, read, accepted):
    values = list(
        dict.fromkeys(
            [
                *accepted,
                "1",
                '"1"',
                "[]",
                "true",
                "null",
                "{}",
                '[1, "2"]',
                "[[1]]",
                "[true]",
            ]
        )
    )
    lines = [f'{{"a": {value}}}' for value in values]
    actual = apply(lambda line: read(json_fields.parse_object(line, ["a"])["a"]), lines)
    assert actual == [accepted.get(value) for value in values]


def test_reads_and_maps_active_vector_entries(spark):
    sparse = Vectors.sparse(9, {2: 0.1, 7: 4.0})
    dense = Vectors.dense(1.0, 0.0)
    vector = col("vector")
    df = spark.createDataFrame([(sparse,), (dense,)], ["vector"]).coalesce(1)
    actual = df.select(
        vectors.active_entries(vector),
        vectors.map_active_values(vector, lambda x: x / 3),
    ).collect()
    assert [row[0] for row in actual] == [[(2, 0.1), (7, 4.0)], [(0, 1.0), (1, 0.0)]]
    assert [row[1] for row in actual] == [
        Vectors.sparse(9, {2: 0.1 / 3, 7: 4 / 3}),
        Vectors.dense(1 / 3, 0.0),
    ]


def test_handles_special_characters_in_column_names_and_literals(table):
    df = table("`a.b` string, `c``d` int", [("it's ${x}", 2)])
    mapped_value = columns.collection_literal(
        {"it's ${x}": 0.1}, "map<string, double>"
    )[columns.named("a.b")]
    assert tuple(df.select(mapped_value, columns.named("c`d")).first()) == (0.1, 2)

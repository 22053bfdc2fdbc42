"""Finds and replaces text spans with Spark SQL functions, in near-linear time in the text length.

A span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are zero-based and measured in code points.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from tierwise.llm.corpus import bind_once


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over non-negative numbers, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    strides = lit([2**power for power in range(31)])
    return bind_once(
        values,
        lambda arr: aggregate(
            F.filter(strides, lambda stride: stride < size(arr)), arr, scan_step
        ),
    )


def find_matching_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``start`` and ``end`` of the leftmost, non-overlapping ``pattern`` matches that satisfy ``predicate``.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def locate_matches(matches: Column, accepted: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        spans = zip_with(
            ends,
            matches,
            lambda end, match: struct(
                (end - length(match)).alias("start"), end.alias("end")
            ),
        )
        accepted_spans = F.filter(spans, lambda _, i: accepted[i])
        return when(array_contains(accepted, True), accepted_spans).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: bind_once(
            transform(matches, lambda match: predicate(match)),
            lambda flags: locate_matches(matches, flags),
        ),
    )


def _with_running_max_end(
    spans: Column, build_expr: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Call ``build_expr`` with a function that maps a span index to the maximum end of all preceding spans."""
    return bind_once(
        _prefix_scan(spans["end"], greatest),
        lambda max_ends: build_expr(lambda i: coalesce(get(max_ends, i - 1), lit(0))),
    )


def drop_nested_spans(spans: Column, must_stay: Callable[[Column], Column]) -> Column:
    """Drop spans contained in an earlier span unless they satisfy ``must_stay``. ``spans`` must be sorted by start."""

    def filter_spans(arr: Column, prev_max_end: Callable[[Column], Column]) -> Column:
        return F.filter(
            arr, lambda span, i: must_stay(span) | (span["end"] > prev_max_end(i))
        )

    return bind_once(
        spans,
        lambda arr: _with_running_max_end(
            arr, lambda prev_max_end: filter_spans(arr, prev_max_end)
        ),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans``, sorted by start, with ``[KIND]`` in ``text``. Overlapping spans use the first span's kind."""

    def redact(utf32: Column, prev_max_end: Callable[[Column], Column]) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_max_end(i),
                concat(slice_text(prev_max_end(i), span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, render_segment), ""),
            slice_text(prev_max_end(size(spans)), length(text)),
        )

    # UTF-32 allows constant-time offset lookup; with a string, Spark would scan from the start for each span.
    redacted = bind_once(
        encode(text, "UTF-32"),
        lambda utf32: _with_running_max_end(
            spans, lambda prev_max_end: redact(utf32, prev_max_end)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)

"""Tokenization, n-grams and pattern matching for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
    zip_with,
)

# Null text is replaced with a placeholder. A token is two or more letters, digits or underscores.
MISSING_TEXT = "unknown"
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text: Column) -> Column:
    """Split the full text into lowercase tokens, in order, without stemming or normalisation."""
    return regexp_extract_all(
        lower(coalesce(text, lit(MISSING_TEXT))), lit(TOKEN_PATTERN), 0
    )


def ngrams(tokens: Column, max_n: int) -> Column:
    """Return all n-grams of 1 to ``max_n`` tokens as space-separated strings."""
    ngrams_by_length = [tokens]
    for n in range(2, max_n + 1):
        count = greatest(F.size(tokens) - (n - 1), lit(0))
        prefixes = F.slice(ngrams_by_length[-1], 1, count)
        last_tokens = F.slice(tokens, n, count)
        ngrams_by_length.append(
            zip_with(
                prefixes,
                last_tokens,
                lambda prefix, token: concat_ws(" ", prefix, token),
            )
        )
    return concat(*ngrams_by_length)


def run_lengths(ordered: Column) -> Column:
    """Run-length encode a sorted array as ``(term, term_count)`` structs."""
    size = F.size(ordered)
    equals_next = zip_with(
        ordered,
        F.slice(ordered, 2, size),
        lambda value, next_value: value.eqNullSafe(next_value),
    )
    ends = array_remove(
        transform(
            equals_next, lambda is_equal, index: when(is_equal, 0).otherwise(index + 1)
        ),
        0,
    )
    starts = F.slice(array_prepend(ends, 0), 1, F.size(ends))
    lengths = zip_with(starts, ends, lambda start, end: end - start)
    distinct_terms = array_distinct(ordered)
    counts = when(F.size(distinct_terms) == size, array_repeat(lit(1), size)).otherwise(
        lengths
    )
    return arrays_zip(distinct_terms.alias("term"), counts.alias("term_count"))


def contains_pattern(text: Column, pattern: str) -> Column:
    """Return whether the text contains a case-insensitive match of the regex. Null text never matches."""
    return text.isNotNull() & text.rlike(f"(?iu){pattern}")

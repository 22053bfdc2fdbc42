"""Finds credentials in documents. Only SQL functions are used, and nothing is shuffled.

Rules catch three well-known shapes. Any other long token is a secret if a Markov model of random strings
explains it far better than one of ordinary identifiers (:mod:`tierwise.llm.markov`).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tierwise.functions.columns import with_pushdown_barrier
from tierwise.llm.corpus import TEXT, bind_once, text_or_empty
from tierwise.llm.markov import RandomnessModel
from tierwise.llm.spans import find_matching_spans, redact_spans, drop_nested_spans

# Each rule's pattern, the group that holds the secret, and that group's least length.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# A token must be about 160,000 times likelier as a random string, since identifiers far outnumber secrets.
MIN_LOG_RATIO = 12.0

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
_MIN_DISTINCT_CHARACTERS = 8


def _min_length_predicate(
    pattern: str, group: int, length: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(regexp_extract(match, pattern, group)) >= length


def secret_spans(
    text: Column, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """The ``kind``, ``start``, ``end`` and ``by_rule`` of every secret in a non-null text, by start and then kind."""

    def looks_random(token: Column) -> Column:
        is_varied = size(array_distinct(split(token, ""))) >= _MIN_DISTINCT_CHARACTERS
        return (
            (model.log_likelihood_ratio(token) >= min_log_ratio)
            & token.rlike("[A-Za-z]")
            & is_varied
        )

    def ranked(spans: Column, rank: int) -> Column:
        return transform(
            spans,
            lambda own: struct(
                own["start"].alias("start"),
                lit(rank).alias("rank"),
                own["end"].alias("end"),
            ),
        )

    def named(span: Column) -> Column:
        return struct(
            lit([*RULES, "random"])[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (span["rank"] < len(RULES)).alias("by_rule"),
        )

    found = [
        find_matching_spans(text, rule[0], _min_length_predicate(*rule))
        for rule in RULES.values()
    ]
    found.append(find_matching_spans(text, _TOKEN_PATTERN, looks_random))
    in_order = sort_array(
        concat(*(ranked(spans, rank) for rank, spans in enumerate(found)))
    )
    return drop_nested_spans(
        transform(in_order, named), must_stay=lambda span: span["by_rule"]
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add ``spans``: the secrets in each whole text, in code points, sorted by start and then by kind.

    Every leftmost, non-overlapping match of each of the ``RULES`` is reported, even where kinds overlap. The
    model adds spans of kind ``random`` that no such match contains. Plain numbers are never secrets.

    A null or empty text has no spans. Each row is judged alone, also if it is repeated or has no id. Other
    columns are kept unless they are named ``spans``, and an empty table gives an empty result.
    """
    return docs.withColumn(
        "spans",
        with_pushdown_barrier(secret_spans(text_or_empty(), model, min_log_ratio)),
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Replace what :func:`find_secrets` finds by marks such as ``[HEX]``. Null texts and all else are unchanged."""
    spans = secret_spans(text_or_empty(), model, min_log_ratio)
    return docs.withColumn(
        TEXT,
        bind_once(spans, lambda found: redact_spans(col(TEXT).cast("string"), found)),
    )

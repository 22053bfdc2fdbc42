"""Small synthetic corpora and shared test helpers."""

from collections import Counter
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "key",
    "version",
    "suspects",
    "node",
    "words",
    "cell",
    "draw",
    "document",
    "_spare0",
    "_salt",
    "a.b",
]

_SYLLABLES = "ta re mo li su ka ven dor ith ül ño é an is".split()
_SHORT_WORDS = "the of and to in a is it".split()


def words(seed: int, n_words: int) -> list[str]:
    """Generate pseudo-random words. Different seeds are unlikely to share a five-word shingle."""
    rng = Random(seed)
    return [
        (
            rng.choice(_SHORT_WORDS)
            if position % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for position in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    """Return the output of ``words`` joined with spaces."""
    return " ".join(words(seed, n_words))


def generate_edited_text(seed: int, n_words: int, *positions: int) -> str:
    """Return the output of ``generate_text`` with the words at ``positions`` replaced."""
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(words(seed, n_words))
    )


# Null, empty, whitespace-only, very short and very long texts, duplicate rows, and null ids.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "x"),
    (904, "X"),
    (905, "nul\x00 no break 😀 ﻿mark"),
    (906, generate_text(906, 40_000)),
    (907, generate_text(907, 60)),
    (907, generate_text(907, 60)),
    (908, "ab" * 20_000),
    (909, "ab" * 300),
    (910, "again " * 500),
    (None, generate_text(907, 60)),
    (None, None),
]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column whose value is its name."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def preserves_extra_columns(rows: list) -> bool:
    """Return whether the columns added by ``with_conflicting_columns`` are unchanged."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def to_multiset(rows: list, *columns: str) -> Counter:
    """Return the given columns as a multiset of tuples, for order-independent comparison."""
    return Counter(tuple(row[column] for column in columns) for row in rows)


def reference_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels

"""Generate training examples for an unlabelled corpus by embedding synthetic PII and hard negatives in its words."""

import math
import string
from functools import partial
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from tierwise.llm.corpus import bounded_sample, row_hash, text_bytes
from tierwise.llm.pii_candidates import CONTEXT_KEYWORDS, passes_luhn
from tierwise.llm.runtime import make_batched_udf, keep

# Template placeholders: # is a digit, N a digit from 2 to 9, H a hexadecimal digit, B a number up to 255, W a word,
# and C the Luhn check digit of the preceding digits. All other characters are literals.
_PII_TEMPLATES = {
    "email": [
        "W@W.com",
        "W.W##@W.W.org",
        "W_W@W#.de",
        "W [at] W [dot] com",
        "W(at)W(dot)org",
        "W.W[at]W.net",
        "W at W dot com",
        "W at W dot W dot edu",
        "W @ W.com",
    ],
    "ip": [
        "B.B.B.B",
        "B.B.B[.]B",
        "B[.]B[.]B[.]B",
        "2HHH:HHH:HHHH:HHHH:HH:HHHH:HHHH:HHHH",
        "2HHH:HHH::HHHH:HHH:HHHH",
        "fe80::HHHH:HHHH:HHHH:HHHH",
    ],
    "card": [
        "4##############C",
        "5##############C",
        "4###########C",
        "4### #### #### ###C",
        "5###-####-####-###C",
        "4###.####.####.###C",
        "37## ###### ####C",
    ],
    "phone": [
        "+1 (N##) N##-####",
        "+N# ## #### ####",
        "+N##########",
        "+N# # ## ## ## ##",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N## #######",
        "0N# #### ####",
        "0N ## ## ## ##",
    ],
}
# Labelled as phone numbers only when preceded by a keyword such as "call".
_AMBIGUOUS_TEMPLATES = ["N#########", "N##-####", "N## ### ####", "N## ### ###"]
_HARD_NEGATIVE_TEMPLATES = [
    "20##-0N-1#",
    "1#.0N.20##",
    "1#/0N/19##",
    "20##-0N-1# 1#:3#:4#",
    "19##-20##",
    "1#:2#",
    "1#########",
    "1############",
    "978-#-###-#####-#",
    "978##########",
    "N###############",
    "####-####-####-####",
    "N.###.###",
    "N ### ###",
    "$N######.##",
    "N#.#######",
    "#.#.#.#.#",
    "N##.N##.9##.N##",
    "## ## ## ## ## ## ## ##",
    "### #### ## ##### ### #### ####",
    "W-N##-N##-####-W",
    "HH:HH:HH:HH:HH:HH",
    "W at W.com",
    "W at W.W",
    "W@#.#.#",
    "W @ #.##",
    "W at #.##",
    "HHHHHHHa0######cHHHHHHHH",
    "HHHHe##########fHHHH",
    "W=0########bHHHHHH",
    "HHHHHHHHd#########",
    "HHHHc##############aHHHH",
]
_CONTEXT_WORDS = 32


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    choices = {
        "#": string.digits,
        "N": "23456789",
        "H": "0123456789abcdef",
        "B": range(256),
        "W": words,
    }
    value = ""
    for symbol in template:
        if symbol == "C":
            digits = "".join(filter(str.isdigit, value))
            value += next(
                check_digit
                for check_digit in string.digits
                if passes_luhn(digits + check_digit)
            )
        else:
            value += str(rng.choice(choices.get(symbol, symbol)))
    return value


def _generate_example(words: list[str], rng: Random) -> tuple[str, list[tuple]]:
    kind = rng.choice(list(_PII_TEMPLATES))
    is_pii = rng.random() < 0.5
    is_ambiguous = rng.random() < 0.12
    if is_ambiguous:
        kind = "phone"
        templates = _AMBIGUOUS_TEMPLATES
        has_keyword = is_pii or rng.random() < 0.5
    else:
        templates = _PII_TEMPLATES[kind] if is_pii else _HARD_NEGATIVE_TEMPLATES
        has_keyword = rng.random() < 0.4
    prefix = " ".join(rng.choices(words, k=rng.randrange(8))) + rng.choice(
        [" ", " ", ". ", "\n"]
    )
    if has_keyword:
        prefix += rng.choice(
            CONTEXT_KEYWORDS[kind if is_pii else "other"]
        ) + rng.choice([" ", ": ", " is ", " me on "])
    value = _fill_template(rng.choice(templates), words, rng)
    distractor_template = (
        " 1#/2# " if kind == "card" and is_pii else ", W ### W ####### "
    )
    suffix = _fill_template(
        rng.choice([" ", " ", ". ", ", ", "\n", distractor_template]), words, rng
    )
    text = prefix + value + suffix + " ".join(rng.choices(words, k=rng.randrange(8)))
    return text, [(kind, len(prefix), len(prefix) + len(value))] if is_pii else []


def _examples(text: bytes, n_examples: int) -> list[tuple]:
    """Generate examples from one text, reusing only alphabetic words so that no real PII leaks in unlabelled."""
    rng = Random(text)
    doc_words = [
        word
        for word in text.decode(errors="replace").split()
        if word.isalpha() and len(word) <= 20
    ]
    words = (
        rng.choices(doc_words, k=_CONTEXT_WORDS)
        if doc_words
        else "the and office people example here".split()
    )
    return [_generate_example(words, rng) for _ in range(n_examples)]


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 24_000, max_documents: int = 2000
) -> DataFrame:
    """Generate about ``n_examples`` rows of ``text`` and labelled ``spans`` from at most ``max_documents`` texts."""
    texts_df = docs.select(row_hash().alias("key"), text_bytes().alias("text"))
    texts_df = texts_df.union(docs.sparkSession.range(1).select("id", lit(b"")))
    examples_udf = make_batched_udf(
        docs.sparkSession,
        partial(
            _examples,
            n_examples=math.ceil(n_examples / min(texts_df.count(), max_documents)),
        ),
        "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>",
    )
    sample_df = bounded_sample(
        texts_df, max_documents, col("key"), examples_udf("text").alias("examples")
    )
    return keep(sample_df.select(inline("examples")))

"""Generate candidate PII spans for a single text and extract their format and context features."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 40


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# Strict rules that bypass the model. The lookbehinds do not affect matches; they keep search time linear on long words.
_RULES = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT_PATTERN = r"(?: ?(?:@|[\[({]at[\])}]) ?| at )"
_DOT_PATTERN = r"(?: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)"
# High-recall patterns of bounded length. They overlap one another and also match dates, prices and version numbers.
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern, regex.IGNORECASE))
    for kind, pattern in [
        (
            "email",
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{1,63}}+){{1,8}}",
        ),
        ("ip", rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}(?![0-9])"),
        ("ip", r"(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){1,7}(?!\w)"),
        (
            "card",
            r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
        ),
        ("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
        (
            "phone",
            r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        ),
        ("phone", r"(?<![0-9])[+(]?[0-9](?:[ ./()-]{0,2}[0-9]){6,14}(?![0-9])"),
    ]
]

_DIGIT_PATTERN = regex.compile("[0-9]")
_DIGITS_PATTERN = regex.compile("[0-9]+")
_LETTERS_PATTERN = regex.compile(r"\p{L}+")
# Prefilter: every match of the email rule or the email candidate pattern contains a match of this pattern.
_EMAIL_HINT_PATTERN = regex.compile(
    rf"@|{_AT_PATTERN}[\w-]{{1,63}}+{_DOT_PATTERN}[\w-]", regex.IGNORECASE
)

# Keywords that typically precede each PII kind. Those under "other" precede numbers that are not PII.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail write".split(),
    "ip": "address client gateway host ip login server".split(),
    "card": "amex card carte credit debit karte mastercard payment tarjeta visa".split(),
    "phone": "call cell contact fax mobile phone tel telefon teléfono téléphone".split(),
    "other": "build date id invoice isbn item order part price ref release serial total tracking version".split(),
}


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(2 * value % 10 + value // 5 for value in values[1::2])
    ) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    digit_groups = _DIGITS_PATTERN.findall(value)
    digits = "".join(digit_groups)
    if kind == "ip":
        return all(
            len(octet := group.lstrip("0")) <= 3 and int(octet or 0) <= 255
            for group in digit_groups
        )
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def prefilter_kinds(text: str) -> list[str]:
    """Return the PII kinds that could match. Most prose has no digits or email markers and can be skipped."""
    kinds = ["email"] if _EMAIL_HINT_PATTERN.search(text) else []
    return kinds + ["ip", "card", "phone"] if _DIGIT_PATTERN.search(text) else kinds


def find_rule_spans(text: str, kinds: list[str]) -> Iterator[Span]:
    """Yield the leftmost, non-overlapping matches of each kind's rule that pass validation."""
    for kind in kinds:
        yield from (
            Span(kind, *match.span())
            for match in _RULES[kind].finditer(text)
            if _is_valid(kind, match[0])
        )


def find_candidate_spans(text: str, kinds: list[str]) -> list[Span]:
    """Return the sorted, distinct spans matched by any candidate pattern for the given kinds."""
    searches = [
        (kind, pattern.finditer(text, overlapped=True))
        for kind, pattern in _CANDIDATE_PATTERNS
        if kind in kinds
    ]
    return sorted(
        {Span(kind, *match.span()) for kind, matches in searches for match in matches}
    )


def _format_features(kind: str, value: str) -> list[float]:
    digit_groups = _DIGITS_PATTERN.findall(value) or [""]
    digits = "".join(digit_groups)
    group_lengths = [len(group) for group in digit_groups]
    words = _LETTERS_PATTERN.findall(value.lower()) or [""]
    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        _is_valid(kind, value),
        passes_luhn(digits),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or -1),
        len(digit_groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        sum(map(len, words)),
        len(words[-1]) if value[-1].isalpha() else 0,
        words.count("dot"),
        *(
            value.count(symbol)
            for symbol in (
                " ",
                ".",
                "-",
                "/",
                ":",
                "::",
                "(",
                ")",
                "[",
                "+",
                "@",
                " at ",
            )
        ),
    ]


def _context_features(kind: str, left_context: str, right_context: str) -> list[float]:
    preceding_words = _LETTERS_PATTERN.findall(left_context.lower())[::-1]

    def keyword_proximity(keywords: list[str]) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(preceding_words, 1)
                if word in keywords
            ),
            0.0,
        )

    features = [
        keyword_proximity(CONTEXT_KEYWORDS[kind]),
        keyword_proximity(CONTEXT_KEYWORDS["other"]),
    ]
    for context in (left_context[::-1], right_context):
        features += [
            context[:1].isalnum(),
            context[:1] in tuple(".-/:,") and context[1:2].isalnum(),
            context[:1] in tuple("#$€£%"),
            context[:1] in tuple("(+"),
            bool(_DIGIT_PATTERN.search(context[:3])),
            len(_DIGIT_PATTERN.findall(context)),
        ]
    return features


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return the model's feature vector for one candidate span."""
    kind, start, end = span
    left_context = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    right_context = text[end : end + CONTEXT_CHARACTERS]
    return list(
        map(
            float,
            _format_features(kind, text[start:end])
            + _context_features(kind, left_context, right_context),
        )
    )

"""Split batches of texts into the pre-tokens of a byte-level BPE tokenizer and count their subword tokens.

A pre-token is a run of letters, digits or other symbols with at most one leading space; a run of whitespace;
an English contraction; or one of the tokenizer's special tokens. Boundaries are computed for a whole batch with
vectorised array operations, without creating a Python object per pre-token.
"""

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_TO_CODE_POINT = {byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition and validate that it uses plain byte-level pre-tokenization."""
    json_text = Path(path).read_text(encoding="utf-8")
    config = json.loads(json_text)
    pre_tokenizer_config = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer_config.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer_config.get("use_regex", True)
    has_unsupported_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        not is_byte_level
        or pre_tokenizer_config["add_prefix_space"]
        or config["normalizer"]
        or has_unsupported_flags
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that takes texts unchanged."
        )
    return json_text


class PreTokenizer:
    """Vectorised pre-tokenizer that splits texts exactly like the tokenizer with the given JSON definition."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self._special = {
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})")
        self._class_of = np.zeros(0x110000, np.uint8)

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Uncached characters are classified by probing the tokenizer, whose Unicode version may differ from Python's.
        """
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self._class_of.take(code_points) == _UNKNOWN]
        ):
            matching_classes = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._class_of[code_point] = next(matching_classes, _SPACE)
        return self._class_of.take(code_points)

    def _cuts(self, segments: list[str], joined_text: str) -> np.ndarray:
        """Return a boolean mask of pre-token starts and the end of the text. No rule looks across segments."""
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        classes = self._classes(code_points)
        segment_offsets = np.cumsum([0, *map(len, segments)])
        is_segment_boundary = np.zeros(len(code_points) + 1, bool)
        is_segment_boundary[segment_offsets] = True
        is_boundary = is_segment_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        last_spaces = np.flatnonzero(
            (classes == _SPACE) & is_boundary[1:] & ~is_segment_boundary[1:]
        )
        is_boundary[last_spaces] = True
        is_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        for start, end in (
            match.span() for match in _CONTRACTION_PATTERN.finditer(joined_text)
        ):
            if is_boundary[start] and not is_segment_boundary[start + 1 : end].any():
                is_boundary[start + 1], is_boundary[end] = False, True
        for segment, start in zip(segments, segment_offsets):
            if segment in self._special:
                is_boundary[start + 1 : start + len(segment)] = False
        return is_boundary

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts in order, and the number of pre-tokens per text."""
        joined_text = "".join(texts)
        boundaries = np.flatnonzero(
            self._cuts(
                [
                    segment
                    for text in texts
                    for segment in self._around_special.split(text)
                ],
                joined_text,
            )
        )
        utf8_bytes = (joined_text + "\0").encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80
        )[boundaries].astype(np.int32)
        pre_tokens = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)
        )
        return pre_tokens, np.diff(
            np.searchsorted(boundaries, np.cumsum([0, *map(len, texts)]))
        )

    def n_pieces(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of BPE tokens in each pre-token."""
        bpe_tokenize = self.tokenizer.model.tokenize
        return [
            (
                1
                if pre_token in self._special
                else len(
                    bpe_tokenize(
                        pre_token.encode()
                        .decode("latin-1")
                        .translate(_BYTE_TO_CODE_POINT)
                    )
                )
            )
            for pre_token in pre_tokens
        ]


@lru_cache(maxsize=1)
def pre_tokenizer(definition: str) -> PreTokenizer:
    """Return a cached :class:`PreTokenizer` shared by all tasks in a worker process."""
    return PreTokenizer(definition)

import os
from collections import Counter
from itertools import islice
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
)
from tierwise.llm import token_counts
from tierwise.llm.pre_tokens import PreTokenizer
from tierwise.llm.token_counts import count_tokens

TEXT_FRAGMENTS = [" ", "\n", "'s", "'", "ll", "the", "12", "!", "<|endoftext|>"]
ROWS = [
    (1, "It's 12,345.6 they'll  say\n\n  'twas 　日本語 \x1c\x85"),
    (2, "one <|endoftext|> two<|endoftext|><|endoftext|> <|endoftext"),
    (2, "another text with the same id"),
    (3, "-" * 200 + " " * 90 + "-" * 200),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def splitter(tokenizer_file) -> PreTokenizer:
    return PreTokenizer(tokenizer_file.read_text(encoding="utf-8"))


@pytest.mark.parametrize("broadcast_keys", [token_counts.MAX_BROADCAST_KEYS, 20])
def test_token_counts_match_full_text_encoding(
    table, monkeypatch, tokenizer_file, broadcast_keys
):
    monkeypatch.setattr(token_counts, "MAX_BROADCAST_KEYS", broadcast_keys)
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    actual = count_tokens(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, ROWS)), str(tokenizer_file)
    ).collect()
    assert to_multiset(actual, "doc_id", "n_bytes", "n_tokens") == Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in ROWS
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.text(max_size=2) | st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_subword_counts_sum_to_full_text_token_count(splitter, texts):
    pre_tokens, pre_token_counts = splitter.split(texts)
    subword_counts = iter(splitter.n_pieces(pre_tokens.to_pylist()))
    for text, count in zip(texts, pre_token_counts, strict=True):
        assert sum(islice(subword_counts, count)) == len(
            splitter.tokenizer.encode(text, add_special_tokens=False)
        )


def test_empty_table(table, tokenizer_file):
    assert count_tokens(table(DOCUMENT_SCHEMA, []), str(tokenizer_file)).collect() == []


def test_rejects_tokenizer_that_normalizes_text(table, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            table(DOCUMENT_SCHEMA, []),
            str(tokenizer_file.with_name("word_bpe_49k.json")),
        )

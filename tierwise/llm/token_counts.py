"""Counts byte-level BPE tokens without encoding full documents.

A byte-level BPE tokenizer splits text into pre-tokens (roughly words) and never merges across them. Each distinct
pre-token is therefore tokenized once, and a document's total is the sum of frequency times token count. The most
frequent pre-tokens would be hot keys in that join, so they are broadcast; only the long tail is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_hexdigest

from tierwise.llm.corpus import ID, TEXT, doc_id, text_bytes, version, text_or_empty
from tierwise.llm.pre_tokens import PreTokenizer, pre_tokenizer, read_tokenizer_json
from tierwise.llm.runtime import keep, prepare_executors, workspace

MAX_BROADCAST_KEYS = 300_000

_MAX_KEY_BYTES = 32


def _build_join_keys(pre_tokens: pa.Array) -> pa.Array:
    """Build bounded-size join keys by hashing long pre-tokens.

    Digests are longer than any unhashed key, so the two cannot collide.
    """
    is_long = pc.greater(pc.binary_length(pre_tokens), _MAX_KEY_BYTES)
    digests = [
        "#" + xxh3_128_hexdigest(pre_token.encode())
        for pre_token in pre_tokens.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(pre_tokens, is_long, pa.array(digests, pre_tokens.type))


def _select_most_frequent(vocabulary: DataFrame) -> pa.Table:
    """Return token counts for at most ``MAX_BROADCAST_KEYS`` keys, selected by a power-of-two frequency cutoff."""
    frequency_bucket = floor(log2("n_occurrences"))
    n_keys, cutoff = 0, -1
    for bucket, count in sorted(
        vocabulary.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (n_keys := n_keys + count) > MAX_BROADCAST_KEYS:
            cutoff = bucket
            break
    return (
        vocabulary.filter(frequency_bucket > cutoff).select("key", "n_pieces").toArrow()
    )


def _count_pre_tokens(
    texts: pa.Array, tokenizer: PreTokenizer, common_vocab: pa.Table
) -> pa.Array:
    """Return each text's token count from common pre-tokens and the frequencies of its rare pre-tokens."""
    pre_tokens, counts_per_text = tokenizer.split(texts.to_pylist())
    encoded = pre_tokens.dictionary_encode()
    text_ids = np.repeat(np.arange(len(texts)), counts_per_text)
    keys = _build_join_keys(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    n_pieces = (
        common_vocab["n_pieces"]
        .take(pc.index_in(keys, common_vocab["key"]))
        .fill_null(0)
        .to_numpy()[codes]
    )
    pairs, frequencies = np.unique(
        text_ids[n_pieces == 0] << 32 | codes[n_pieces == 0], return_counts=True
    )
    rare_frequencies = pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
        pa.StructArray.from_arrays(
            [keys.take(pairs & 0xFFFFFFFF), frequencies], ["key", "frequency"]
        ),
    )
    n_common = np.bincount(text_ids, n_pieces, len(texts)).astype(np.int64)
    return pa.StructArray.from_arrays(
        [n_common, rare_frequencies], ["n_common", "rare"]
    )


def _sum_token_counts(partial_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join rare pre-tokens to the vocabulary and sum the token counts per document.

    An extra sentinel row with a per-document join key carries each document's totals through the join.
    """
    sentinel_key = xxhash64(ID, "version").cast("string")
    sentinel = struct(sentinel_key.alias("key"), lit(0).cast("long").alias("frequency"))
    is_sentinel = col("frequency") == 0
    return (
        partial_counts.select(
            ID,
            "version",
            "n_bytes",
            "counts.n_common",
            inline(array_append("counts.rare", sentinel)),
        )
        .withColumns(
            {name: when(is_sentinel, col(name)) for name in ("n_bytes", "n_common")}
        )
        .join(vocabulary.select("key", "n_pieces"), "key", "left")
        .groupBy(ID, "version")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.max("n_common").alias("n_common"),
            F.sum(col("frequency") * zeroifnull("n_pieces")).alias("n_rare"),
            count_if(is_sentinel).alias("n_rows"),
        )
        .withColumn("copy", explode(sequence(lit(1), "n_rows")))
        .selectExpr(ID, "n_bytes", "n_common + n_rare DIV n_rows AS n_tokens")
    )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, using the given tokenizer JSON file.

    No tokens are added, and texts are never truncated or padded. A special token in the text counts as one token.
    The tokenizer file is read on the driver only.

    Null or empty text has zero bytes and tokens. Duplicate rows, rows that share an id and rows with a null id
    are each counted separately. Other columns are ignored. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    prepare_executors(spark)
    tokenizer_json = spark.sparkContext.broadcast(read_tokenizer_json(tokenizer_file))
    text = make_valid_utf8(text_or_empty())

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pre_tokens, _ = pre_tokenizer(tokenizer_json.value).split(
                batch[TEXT].to_pylist()
            )
            yield pa.record_batch(
                pre_tokens.value_counts().flatten(), ["pre_token", "n_occurrences"]
            )

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pre_tokens, n_occurrences in (batch.columns for batch in batches):
            n_pieces = pre_tokenizer(tokenizer_json.value).n_pieces(
                pre_tokens.to_pylist()
            )
            yield pa.record_batch(
                {
                    "key": _build_join_keys(pre_tokens),
                    "n_pieces": n_pieces,
                    "n_occurrences": n_occurrences,
                }
            )

    with workspace(spark) as materialize:
        vocabulary = materialize(
            docs.select(text.alias(TEXT))
            .mapInArrow(count_occurrences, "pre_token string, n_occurrences long")
            .groupBy("pre_token")
            .agg(F.sum("n_occurrences").alias("n_occurrences"))
            .mapInArrow(count_subwords, "key string, n_pieces long, n_occurrences long")
        )
        common_vocab = spark.sparkContext.broadcast(_select_most_frequent(vocabulary))

        @arrow_udf("n_common long, rare array<struct<key: string, frequency: long>>")
        def count_pre_tokens_udf(texts: pa.Array) -> pa.Array:
            return _count_pre_tokens(
                texts, pre_tokenizer(tokenizer_json.value), common_vocab.value
            )

        partial_counts = docs.select(
            doc_id().alias(ID),
            version().alias("version"),
            length(text_bytes()).cast("long").alias("n_bytes"),
            count_pre_tokens_udf(text).alias("counts"),
        )
        token_counts = keep(_sum_token_counts(partial_counts, vocabulary))
    tokenizer_json.destroy()
    common_vocab.destroy()
    return token_counts

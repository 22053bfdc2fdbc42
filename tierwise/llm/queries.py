"""Queries that run each operator on the full tables of an input folder and return one metrics row per input row."""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tierwise.llm.corpus import ID, text_or_empty
from tierwise.llm.decontamination import flag_contaminated
from tierwise.llm.embedding_dedup import embedding_components
from tierwise.llm.jaccard_join import jaccard_components
from tierwise.llm.markov import fit_randomness_model, generate_labelled_samples
from tierwise.llm.mixing import sample_mixture
from tierwise.llm.pii import find_pii, fit_pii_model
from tierwise.llm.pii_candidates import PII_KINDS
from tierwise.llm.pii_examples import generate_synthetic_examples
from tierwise.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from tierwise.llm.secret_scan import RULES, find_secrets
from tierwise.llm.substring_dedup import remove_repeated_windows
from tierwise.llm.suffix_dedup import remove_repeated_bytes
from tierwise.llm.token_counts import count_tokens
from tierwise.llm.topics import with_topics
from tierwise.sources import files

CONTEXT_TOKENS = 512
TOKENIZER_FILE = "byte_bpe_50k.json"
# Exponents applied to each value's token count: topics and sources are rebalanced more strongly than languages.
MIXTURE_TARGETS = {"topic": 0.5, "lang": 0.7, "source": 0.5}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from an input folder."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def _is_held_out() -> Column:
    return crc32(col(ID).cast("string")) % 5 == 0


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids labelled as high quality, excluding the 20% of all ids held out for evaluation."""
    return (
        read_table(spark, folder, "labels")
        .filter((col("quality") == 1) & ~_is_held_out())
        .select(ID)
    )


def sample_balanced_mixture(docs: DataFrame) -> DataFrame:
    """Sample half of the corpus by word count, weighted according to ``MIXTURE_TARGETS``."""
    return sample_mixture(
        with_topics(docs), MIXTURE_TARGETS, tokens="n_words", fraction=0.5
    )


def _summarise_spans(detections: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return per-kind counts and a digest of the rule matches, plus all spans formatted as ``kind:start:end``."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return detections.select(
        ID,
        *map(count_matches, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and similarity."""
    flagged = flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select(
        ID, "contaminated", size("item_ids").cast("long").alias("n_items"), "similarity"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and ``sampled`` flag, balancing by source, language and topic."""
    mixture = sample_balanced_mixture(read_table(spark, folder, "documents"))
    return mixture.select(
        ID, "source", "lang", "topic", "n_words", "probability", "sampled"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document: emails, IP addresses, card numbers and phone numbers."""
    docs = read_table(spark, folder, "documents")
    return _summarise_spans(
        find_pii(docs, fit_pii_model(generate_synthetic_examples(docs))), PII_KINDS
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document metrics for removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_bytes=50
    ).select(
        ID,
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard_components(
        read_table(spark, folder, "documents"), shingle_words=3, similarity=0.9
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Detect password assignments, access keys, hexadecimal keys and other random strings in each document."""
    docs = read_table(spark, folder, "documents")
    return _summarise_spans(
        find_secrets(docs, fit_randomness_model(generate_labelled_samples(docs))), RULES
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document metrics for deduplicating 20-word passages, keeping the first occurrence."""
    single_spaced = trim(
        regexp_replace(text_or_empty(), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_windows(
        read_table(spark, folder, "documents"), window_words=20
    )
    return deduplicated.select(
        ID, "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, its prediction, and whether its label was held out of training."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, folder))
    )
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        ID, _is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 512-token context window.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links, cluster and keep flag at a cosine similarity threshold of 0.9."""
    return embedding_components(read_table(spark, folder, "embeddings"), threshold=0.9)

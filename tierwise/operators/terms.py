"""N-gram extraction from free text and frequency-based vocabulary selection."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    desc,
    explode_outer,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    ln,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tierwise.functions.text import ngrams, run_lengths, tokenize
from tierwise.operators.folds import (
    build_out_of_fold_counts,
    get_out_of_fold_count_names,
)
from tierwise.session import materialize


@dataclass(frozen=True)
class TextSettings:
    """Settings for vocabulary selection.

    The vocabulary holds the ``max_terms`` most frequent n-grams of up to ``max_words`` words that occur
    in at least ``min_docs`` documents. ``texts_repeat`` deduplicates texts before tokenization without
    changing the result; for long, mostly unique texts, the extra shuffle costs more than it saves.
    """

    max_terms: int = 2000
    max_words: int = 2
    min_docs: int = 2
    texts_repeat: bool = True


def with_terms(
    df: DataFrame, text_col: str, max_words: int = TextSettings.max_words
) -> DataFrame:
    """Add a ``_terms`` array of all n-grams in the row's full text, including duplicates."""
    tokenized_df = df.withColumn("_terms", tokenize(col(text_col)))
    return tokenized_df.withColumn("_terms", ngrams(col("_terms"), max_words))


def explode_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Return one ``term`` row per unigram or bigram occurrence."""
    # With a plain explode, Spark would tokenize every text a second time to filter out empty arrays.
    return (
        with_terms(df, text_col)
        .select(explode_outer("_terms").alias("term"))
        .filter(isnotnull("term"))
    )


def count_terms(
    df: DataFrame,
    text_col: str,
    keep: Sequence[str],
    max_words: int = TextSettings.max_words,
) -> DataFrame:
    """Return the ``term_count`` of each distinct ``term`` per document, computed in-row without a shuffle."""
    return (
        with_terms(df, text_col, max_words)
        .withColumn("_terms", sort_array("_terms"))
        .withColumn("_counts", run_lengths(col("_terms")))
        .select(*keep, inline_outer("_counts"))
        .filter(isnotnull("term"))
        .withColumn("term_count", col("term_count").cast("bigint"))
    )


def _compute_term_statistics(
    texts_df: DataFrame, text_col: str, weight_cols: Sequence[str], max_words: int
) -> DataFrame:
    """Compute each term's ``n_docs`` and ``n_occurrences``, as one struct per weight column."""
    # Prepend each text's distinct terms (for document frequency) to its full term list (for occurrences).
    # This yields both statistics without per-text term counts, which would require a sort.
    exploded_df = (
        with_terms(texts_df, text_col, max_words)
        .withColumn("_distinct", array_distinct("_terms"))
        .select(
            *weight_cols,
            size("_distinct").alias("n_distinct"),
            concat("_distinct", "_terms").alias("_listed"),
        )
        .select(
            *weight_cols,
            "n_distinct",
            posexplode_outer("_listed").alias("place", "term"),
        )
        .filter(isnotnull("term"))
    )
    in_distinct_prefix = col("place") < col("n_distinct")

    def build_stats_struct(weight_col: str) -> Column:
        return struct(
            F.sum(when(in_distinct_prefix, col(weight_col))).alias("n_docs"),
            F.sum(when(~in_distinct_prefix, col(weight_col))).alias("n_occurrences"),
        ).alias(weight_col)

    return exploded_df.groupBy("term").agg(*map(build_stats_struct, weight_cols))


def _select_top_terms(
    stats_df: DataFrame, texts_df: DataFrame, weight_col: str, settings: TextSettings
) -> DataFrame:
    """Select the vocabulary for one weight column. Only the selected terms enter the single-partition window."""
    return (
        stats_df.select("term", f"{weight_col}.*")
        .filter(col("n_docs") >= settings.min_docs)
        .orderBy(desc("n_occurrences"), "term")
        .limit(settings.max_terms)
        .withColumn("n_texts", texts_df.agg(F.sum(weight_col)).scalar())
        .select(
            "term",
            (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
            "n_docs",
            "n_occurrences",
            (ln((1 + col("n_texts")) / (1 + col("n_docs"))) + 1).alias("idf"),
        )
    )


def build_vocabulary(
    df: DataFrame, text_col: str, settings: TextSettings = TextSettings()
) -> DataFrame:
    """Return the most frequent terms (ties broken by term), indexed from 0 in code-point order.

    ``idf`` is smoothed and counts every row as a document, including rows with no terms.
    """
    texts_df = (
        df.groupBy(text_col).count()
        if settings.texts_repeat
        else df.select(text_col, lit(1).alias("count"))
    )
    return _select_top_terms(
        _compute_term_statistics(texts_df, text_col, ["count"], settings.max_words),
        texts_df,
        "count",
        settings,
    )


def build_out_of_fold_vocabularies(
    folds_df: DataFrame,
    text_col: str,
    n_folds: int,
    settings: TextSettings = TextSettings(),
) -> DataFrame:
    """Build a vocabulary for each ``fold`` from the other folds' rows. Terms are counted once for all folds."""
    weight_cols = get_out_of_fold_count_names(n_folds)
    texts_df = materialize(
        folds_df.groupBy(text_col).agg(*build_out_of_fold_counts(n_folds))
    )
    max_doc_freq = greatest(
        *(f"{weight_col}.n_docs" for weight_col in weight_cols.values())
    )
    stats_df = _compute_term_statistics(
        texts_df, text_col, list(weight_cols.values()), settings.max_words
    )
    candidates_df = materialize(stats_df.filter(max_doc_freq >= settings.min_docs))
    vocabularies = [
        _select_top_terms(candidates_df, texts_df, weight_col, settings).select(
            lit(fold).alias("fold"), "*"
        )
        for fold, weight_col in weight_cols.items()
    ]
    return reduce(DataFrame.union, vocabularies)

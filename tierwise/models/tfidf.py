"""TF-IDF with sublinear term frequency, smoothed inverse document frequency and L2 normalization."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    inline,
    least,
    lit,
    ln,
    sqrt,
    transform,
    try_divide,
    when,
)

from tierwise.functions.columns import (
    collection_literal,
    with_pushdown_barrier,
    sum_or_zero,
)
from tierwise.functions.numbers import array_sum
from tierwise.functions.vectors import map_active_values, active_entries, active_values
from tierwise.operators.terms import TextSettings, build_vocabulary, with_terms
from tierwise.session import create_small_dataframe

TFIDF_COL = "tfidf"


class Term(NamedTuple):
    """A vocabulary entry."""

    term: str
    n_occurrences: int
    idf: float


# MLlib rejects an empty vocabulary. The empty string is never a term, so this placeholder matches nothing.
_PLACEHOLDER_TERM = Term("", 0, 1.0)


class TermWeighterModel(Model):
    """Adds ``tfidf``, a sparse vector with one index per term, in code-point order.

    The vocabulary is bounded, so the transformation is row-wise and needs no shuffle.
    """

    def __init__(self, text: str, terms: Sequence[Term], max_words: int):
        super().__init__()
        self.text = text
        self.terms = sorted(terms)
        self.max_words = max_words
        self._names = [entry.term for entry in self.terms or [_PLACEHOLDER_TERM]]
        self._idf = [entry.idf for entry in self.terms or [_PLACEHOLDER_TERM]]
        self._counter = CountVectorizerModel.from_vocabulary(
            self._names, inputCol="_terms", outputCol="_counts"
        )

    def _count(self, dataset: DataFrame) -> DataFrame:
        # Copy the vectorizer because concurrent fits share this model.
        return self._counter.copy().transform(
            with_terms(dataset, self.text, self.max_words)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # 1 + ln(1) is 1, so texts with no repeated terms can skip sublinear scaling.
        counts = col("_counts")
        has_repeats = array_max(active_values(counts)) > 1
        sublinear_tf = when(
            has_repeats, map_active_values(counts, lambda count: 1 + ln(count))
        ).otherwise(counts)
        weighting_pipeline = PipelineModel(
            [
                ElementwiseProduct(
                    scalingVec=self._idf, inputCol="_counts", outputCol="_scaled"
                ),
                Normalizer(inputCol="_scaled", outputCol=TFIDF_COL),
            ]
        )
        tf_df = self._count(dataset).withColumn(
            "_counts", with_pushdown_barrier(sublinear_tf)
        )
        return weighting_pipeline.transform(tf_df).drop("_terms", "_counts", "_scaled")

    def entries(self, dataset: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return TF-IDF in long format: one row per text and matched term, with ``term_index`` and ``weight``."""
        term = collection_literal(self._names, "array<string>")[col("term_index")]
        idf = collection_literal(self._idf, "array<double>")
        counts = active_entries(col("_counts"))
        scaled = transform(
            counts,
            lambda entry: entry.withField(
                "value", (1 + ln(entry["value"])) * idf[entry["index"]]
            ),
        )
        l2_norm = sqrt(
            array_sum(transform("_scaled.value", lambda value: value * value))
        )
        return (
            self._count(dataset)
            .select(*key_cols, with_pushdown_barrier(scaled).alias("_scaled"))
            .withColumn("_length", l2_norm)
            .select(
                *key_cols, "_length", inline("_scaled").alias("term_index", "weight")
            )
            .select(
                *key_cols,
                term.alias("term"),
                "term_index",
                (col("weight") / col("_length")).alias("weight")
            )
        )

    def _commonest_first(self) -> list[Term]:
        return sorted(self.terms, key=lambda entry: (-entry.n_occurrences, entry.term))

    def cut(self, max_terms: int) -> "TermWeighterModel":
        """Return a model with the ``max_terms`` most frequent terms, equivalent to refitting with that lower limit."""
        return TermWeighterModel(
            self.text, self._commonest_first()[:max_terms], self.max_words
        )

    def coverage(self, dataset: DataFrame, vocab_sizes: Sequence[int]) -> DataFrame:
        """Compute row and term-occurrence coverage for each vocabulary size in a single scan."""
        rank_by_term = {
            entry.term: rank for rank, entry in enumerate(self._commonest_first())
        }
        ranks = collection_literal(
            [rank_by_term[entry.term] for entry in self.terms], "array<int>"
        )
        top_terms = F.filter(
            "known", lambda entry: ranks[entry["index"]] < col("max_terms")
        )
        n_rows = col("count")
        n_matched = col("captured")
        per_text_df = (
            self._count(dataset.groupBy(self.text).count())
            .select(
                n_rows,
                F.size("_terms").alias("total"),
                active_entries(col("_counts")).alias("known"),
            )
            .withColumn("max_terms", explode(lit(list(vocab_sizes))))
            .select(
                "max_terms",
                n_rows,
                "total",
                array_sum(top_terms["value"]).alias("captured"),
            )
        )
        sizes_df = create_small_dataframe(
            dataset.sparkSession, [(size,) for size in vocab_sizes], "max_terms int"
        )
        return (
            per_text_df.unionByName(sizes_df, allowMissingColumns=True)
            .groupBy("max_terms")
            .agg(
                least("max_terms", lit(len(self.terms))).alias("n_terms"),
                sum_or_zero(when(n_matched > 0, n_rows)).alias("n_covered_visits"),
                sum_or_zero(when(n_matched == 0, n_rows)).alias("n_empty_visits"),
                try_divide(
                    F.sum(n_rows * n_matched), F.sum(n_rows * col("total"))
                ).alias("occurrence_share"),
            )
        )


class TfidfVectorizer(Estimator):
    """Learns a vocabulary and its inverse document frequencies from the column ``text``."""

    def __init__(self, text: str, settings: TextSettings = TextSettings()):
        super().__init__()
        self.text = text
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> TermWeighterModel:
        vocabulary_df = build_vocabulary(dataset, self.text, self.settings).select(
            *Term._fields
        )
        return TermWeighterModel(
            self.text,
            [Term(*row) for row in vocabulary_df.collect()],
            self.settings.max_words,
        )

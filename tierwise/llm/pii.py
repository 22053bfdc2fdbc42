"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict rules match the unambiguous cases. High-recall patterns generate many more candidate spans, which overlap
and are mostly false positives (:mod:`tierwise.llm.pii_candidates`). Gradient-boosted trees score each candidate
on its format and context, and it is accepted if it reaches the threshold calibrated for its kind on a holdout
set. Detection is a single pass over the documents with no shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, inline, xxhash64

from tierwise.llm.corpus import TEXT, bounded_sample, text_bytes, uniform
from tierwise.llm.pii_candidates import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    prefilter_kinds,
    find_rule_spans,
    extract_span_features,
)
from tierwise.llm.runtime import make_batched_udf, workspace
from tierwise.llm.spans import redact_spans
from tierwise.models.tree_nodes import tree_nodes

HOLDOUT_FRACTION = 0.25
N_TREES, TREE_DEPTH = 25, 6

_MARGIN_BIN_WIDTH = 0.01
_TRAINING_TASKS = 4
_SCORING_BATCH_SIZE = 4096
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"


@dataclass(frozen=True)
class PiiModel:
    """Gradient-boosted trees flattened into node arrays, with a margin threshold for each PII kind."""

    roots: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    # Leaf nodes point to themselves.
    children: np.ndarray
    votes: np.ndarray
    thresholds: dict[str, float]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        gbt_model: GBTClassificationModel,
        thresholds: dict[str, float],
    ) -> "PiiModel":
        """Convert a fitted GBT model to arrays so candidates can be scored in the UDF that generates them."""
        tree_ids, node_ids, left, right, features, split_values, predictions = map(
            np.array, zip(*tree_nodes(spark, gbt_model), strict=True)
        )
        indices = np.arange(len(node_ids))
        children = np.where(
            left < 0, indices, np.stack([left, right]) + indices - node_ids
        )
        weighted_predictions = predictions * np.array(gbt_model.treeWeights)[tree_ids]
        return cls(
            indices[node_ids == 0],
            features,
            split_values.astype(float),
            children,
            weighted_predictions,
            thresholds,
        )

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the tree predictions for each row of features."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        for _ in range(TREE_DEPTH):
            goes_right = (
                np.take_along_axis(feature_matrix, self.features[nodes], axis=1)
                > self.cuts[nodes]
            )
            nodes = self.children[goes_right.astype(int), nodes]
        return self.votes[nodes].sum(axis=1)


def _label_candidates(raw: bytes, spans: list[dict] | None) -> list[tuple]:
    text = raw.decode(errors="replace")
    true_spans = {
        Span(span["kind"], span["start"], span["end"]) for span in spans or () if span
    }
    candidates = find_candidate_spans(text, prefilter_kinds(text))
    return [
        (*span, extract_span_features(text, span), float(span in true_spans))
        for span in candidates
    ]


def calibrate_threshold(
    bins: list[tuple[int, int, float]], min_probability: float
) -> float:
    """Return the margin at which an isotonic fit of ``(bin, n_rows, n_true)`` bins reaches ``min_probability``.

    This is the cutoff that maximises ``n_true - min_probability * n_rows`` summed over the bins above it.
    If that sum is never positive, returns infinity so that no candidate is accepted.
    """
    bin_ids, n_rows, n_true = np.array(sorted(bins, reverse=True)).reshape(-1, 3).T
    cumulative_gain = np.cumsum(n_true - min_probability * n_rows)
    if not (cumulative_gain > 0).any():
        return math.inf
    cutoff_bin, *lower_bins = bin_ids[cumulative_gain.argmax() :]
    return _MARGIN_BIN_WIDTH * (
        (cutoff_bin + lower_bins[0] + 1) / 2 if lower_bins else cutoff_bin
    )


def fit_pii_model(
    examples_df: DataFrame, max_rows: int = 50_000, min_probability: float = 0.7
) -> PiiModel:
    """Train on rows of ``text`` and ground-truth ``spans``, each with a ``kind``, ``start`` and ``end``.

    The trees are fitted on at most ``max_rows`` candidates. A quarter of the texts is held out, and all of its
    candidates are used to calibrate each kind's threshold: the margin at which a span is PII with
    probability ``min_probability``.
    """
    spark = examples_df.sparkSession
    candidates_udf = make_batched_udf(
        spark,
        _label_candidates,
        "array<struct<kind: string, start: int, end: int, features: array<double>, label: double>>",
    )
    with workspace(spark) as materialize:
        labelled_df = examples_df.select(
            uniform(text_bytes()).alias("draw"),
            inline(candidates_udf(text_bytes(), "spans")),
        )
        candidates_df = materialize(labelled_df).withColumn(
            "features", array_to_vector("features")
        )
        is_holdout = col("draw") < HOLDOUT_FRACTION
        sample_key = xxhash64("draw", "kind", "start", "end")
        train_df = materialize(
            bounded_sample(
                candidates_df.filter(~is_holdout),
                max_rows,
                sample_key,
                "features",
                "label",
            )
        )
        if train_df.isEmpty():
            raise ValueError("The examples hold no candidate span to learn from.")
        classifier = GBTClassifier(
            maxIter=N_TREES,
            maxDepth=TREE_DEPTH,
            stepSize=0.3,
            minInstancesPerNode=5,
            seed=42,
        )
        gbt_model = classifier.fit(train_df.repartition(_TRAINING_TASKS))
        bins = (
            gbt_model.transform(candidates_df.filter(is_holdout))
            .groupBy(
                "kind", floor(vector_to_array("rawPrediction")[1] / _MARGIN_BIN_WIDTH)
            )
            .agg(count("*"), F.sum("label"))
            .collect()
        )
    thresholds = {
        kind: calibrate_threshold(
            [row[1:] for row in bins if row.kind == kind], min_probability
        )
        for kind in PII_KINDS
    }
    return PiiModel.of(spark, gbt_model, thresholds)


def _filter_candidates(
    text: str, candidates: list[Span], model: PiiModel
) -> list[Span]:
    """Return the candidates that reach their kind's threshold, sorted by descending margin."""
    accepted = []
    for offset in range(0, len(candidates), _SCORING_BATCH_SIZE):
        batch = candidates[offset : offset + _SCORING_BATCH_SIZE]
        scored = zip(
            model.margins(
                np.array([extract_span_features(text, span) for span in batch])
            ),
            batch,
            strict=True,
        )
        accepted += [
            (-margin, span)
            for margin, span in scored
            if margin >= model.thresholds[span.kind]
        ]
    return [span for _, span in sorted(accepted)]


def _find(raw: bytes, model: PiiModel) -> list[tuple]:
    text = raw.decode(errors="replace")
    kinds = prefilter_kinds(text)
    detections = [(*span, True) for span in find_rule_spans(text, kinds)]
    rule_mask, model_mask = np.zeros((2, len(text)), bool)
    for _, start, end, _ in detections:
        rule_mask[start:end] = True
    for kind, start, end in _filter_candidates(
        text, find_candidate_spans(text, kinds), model
    ):
        if not rule_mask[start:end].all() and not model_mask[start:end].any():
            model_mask[start:end] = True
            detections.append((kind, start, end, False))
    return sorted(
        detections, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2])
    )


def _detect_spans(spark: SparkSession, model: PiiModel) -> Column:
    return make_batched_udf(spark, partial(_find, model=model), _SPANS_TYPE)(
        text_bytes()
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column with the PII in each full text, as code point offsets sorted by start and then kind.

    Rule matches are always reported, with ``by_rule`` set. The model adds spans not fully covered by rule matches.
    When model spans overlap, the highest-scoring one is kept, with ties broken by kind and then position.

    Null or empty text has no spans. Rows are processed independently, including duplicates and rows with no id.
    Input columns are preserved, except that an existing ``spans`` is replaced. Empty input returns an empty result.
    """
    return docs.withColumn("spans", _detect_spans(docs.sparkSession, model))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Run :func:`find_pii` and replace each span in ``text`` with a placeholder like ``[EMAIL]``. Nulls stay null."""
    return find_pii(docs, model).withColumn(
        TEXT, redact_spans(col(TEXT).cast("string"), col("spans"))
    )

"""Document quality scoring with positive-unlabelled (PU) learning, using trusted documents as positives.

Unlabelled text is a mixture of good and bad documents. Given the class prior (the fraction of good documents), the
negative-class risk can be estimated without negative labels: it is the loss on the unlabelled set minus the prior
times the loss on the trusted set. It is clamped at zero, as a negative risk means overfitting (Kiryo et al., 2017).

The prior is also estimated. The top-scoring documents are assumed to be all positive, so the prior is the ratio of
their frequency in the unlabelled set to that in the trusted set (best-bin estimation; Garg et al., 2021).
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    floor,
    least,
    lit,
    transform,
    when,
    zip_with,
)

from tierwise.llm.corpus import (
    ID,
    bounded_sample,
    doc_id,
    id_join_key,
    row_hash,
    text_bytes,
)
from tierwise.llm.runtime import make_batched_udf, workspace

MIN_SCORE = 0.3

# Byte classes: uppercase letters, digits, whitespace, sentence punctuation, and other ASCII symbols.
_BYTE_CLASSES = np.array(
    [
        [chr(value) in members for value in range(256)]
        for members in (
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            "0123456789",
            " \t\n\r",
            ".,;:",
            '!"#$%&()*+/<=>?@[\\]^_`{|}~',
        )
    ],
    float,
)
_N_FEATURES = len(_BYTE_CLASSES) + 8
# Index of the text length feature (log word count).
_LENGTH_FEATURE_INDEX = len(_BYTE_CLASSES)
_SEGMENT_WORDS = 50
_N_STEPS, _STEP_SIZE, _MOMENTUM = 500, 0.1, 0.9
_N_BINS = 1000


def text_features(text: bytes) -> np.ndarray:
    """Compute vocabulary-independent composition and repetition features over the full text."""
    if not (words := text.split()):
        return np.zeros(_N_FEATURES)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = text.splitlines()
    segments = (
        words[start : start + _SEGMENT_WORDS]
        for start in range(0, len(words), _SEGMENT_WORDS)
    )
    byte_class_ratios = (
        _BYTE_CLASSES
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    text_stats = [
        math.log(len(words)),
        math.log(lengths.mean()),
        np.count_nonzero(lengths == 1) / len(words),
        np.count_nonzero(lengths <= 3) / len(words),
        1 - sum(len(set(segment)) for segment in segments) / len(words),
        (max(Counter(words).values()) - 1) / len(words),
        1 - len(set(lines)) / len(lines),
        min(len(zstandard.compress(text, 1)) / len(text), 1),
    ]
    return np.append(byte_class_ratios, text_stats)


def _extract_features(spark: SparkSession) -> Column:
    return make_batched_udf(spark, text_features, "array<double>")(text_bytes())


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each feature's deviation above and below its centre, with the estimated class ``prior``.

    ``longest`` is the maximum length feature seen in training. Scoring clips the feature to this value to avoid
    extrapolating; otherwise very long texts would be rejected on length alone.
    """

    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    prior: float
    longest: float = math.inf

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept, then the positive and the negative standardised deviations."""
        deviations = (features - self.centres) / self.spreads
        return np.column_stack(
            [
                np.ones(len(features)),
                np.maximum(deviations, 0),
                np.maximum(-deviations, 0),
            ]
        )

    def score(self, features: Column) -> Column:
        """Return the probability that a document with these features is high quality."""
        weights_above, weights_below = (
            lit(half.tolist())
            for half in self.weights[1:].reshape(2, -1) / self.spreads
        )
        clipped = transform(
            features,
            lambda x, i: when(
                i == _LENGTH_FEATURE_INDEX, least(x, lit(self.longest))
            ).otherwise(x),
        )
        deviations = zip_with(
            clipped, lit(self.centres.tolist()), lambda value, centre: value - centre
        )
        terms = transform(
            deviations,
            lambda x, i: x * when(x > 0, weights_above[i]).otherwise(-weights_below[i]),
        )
        return 1 / (
            1
            + exp(
                -aggregate(
                    terms, lit(float(self.weights[0])), lambda total, term: total + term
                )
            )
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _loss_gradient(inputs: np.ndarray, weights: np.ndarray, label: int) -> np.ndarray:
    """Return the gradient of the mean logistic loss, using ``label`` as the target for every row."""
    return (_sigmoid(inputs @ weights) - label) @ inputs / len(inputs)


def _run_gradient_descent(
    gradient: Callable[[np.ndarray], np.ndarray], n_rows: int
) -> np.ndarray:
    """Run gradient descent with momentum and an L2 penalty that decreases as ``n_rows`` grows."""
    weights, velocity = np.zeros((2, 2 * _N_FEATURES + 1))
    penalty = np.append(0, np.full(2 * _N_FEATURES, 0.3 / math.sqrt(n_rows)))
    for _ in range(_N_STEPS):
        velocity = _MOMENTUM * velocity + gradient(weights) + penalty * weights
        weights = weights - _STEP_SIZE * velocity
    return weights


def minimise_pu_risk(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk on these inputs."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_grad = prior * _loss_gradient(trusted, weights, 1)
        negative_risk = (
            np.logaddexp(0, unlabelled @ weights).mean()
            - prior * np.logaddexp(0, trusted @ weights).mean()
        )
        if negative_risk < 0:
            return positive_grad
        return (
            positive_grad
            + _loss_gradient(unlabelled, weights, 0)
            - prior * _loss_gradient(trusted, weights, 0)
        )

    return _run_gradient_descent(gradient, len(trusted))


def estimate_class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of good documents from both sets' score histograms, ordered by descending score.

    Uses the score threshold whose unlabelled-to-trusted ratio has the lowest upper confidence bound.
    """
    trusted_tail = np.cumsum(trusted) / trusted.sum()
    unlabelled_tail = np.cumsum(unlabelled) / unlabelled.sum()
    error_margin = sum(
        math.sqrt(math.log(40) / (2 * counts.sum())) for counts in (trusted, unlabelled)
    )
    best_bin = np.argmax(trusted_tail / (unlabelled_tail + error_margin))
    return min(1.0, float(unlabelled_tail[best_bin] / trusted_tail[best_bin]))


def _score_histogram(df: DataFrame, score: Column) -> np.ndarray:
    counts = np.zeros(_N_BINS + 1)
    for bin_index, count in df.groupBy(floor((1 - score) * _N_BINS)).count().collect():
        counts[bin_index] = count
    return counts


def _sample_features(df: DataFrame, max_rows: int) -> np.ndarray:
    column = bounded_sample(df, max_rows, col("row"), "features").toArrow()["features"]
    return column.combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Fit a quality model with ``docs`` as the unlabelled set and the documents in ``trusted_ids`` as positives.

    Weights are fitted on at most ``max_rows`` rows of each set; the prior is estimated over all rows. Features
    come from the text only. Duplicate, null and unmatched trusted ids are ignored. If there are no trusted
    documents, returns an untrained model that scores every text 0.5.
    """
    spark = docs.sparkSession
    with workspace(spark) as materialize:
        corpus = materialize(
            docs.select(
                id_join_key().alias(ID),
                row_hash().alias("row"),
                _extract_features(spark).alias("features"),
            )
        )
        positives = materialize(
            corpus.join(trusted_ids.select(doc_id().alias(ID)), ID, "left_semi")
        )
        trusted, unlabelled = _sample_features(positives, max_rows), _sample_features(
            corpus, max_rows
        )
        model = QualityModel(
            np.zeros(_N_FEATURES),
            np.ones(_N_FEATURES),
            np.zeros(2 * _N_FEATURES + 1),
            prior=0.5,
        )
        if not len(trusted) or not len(unlabelled):
            return model
        model = replace(
            model,
            centres=np.median(trusted, axis=0),
            spreads=unlabelled.std(axis=0) + 0.01,
            longest=float(
                max(
                    sample[:, _LENGTH_FEATURE_INDEX].max()
                    for sample in (trusted, unlabelled)
                )
            ),
        )
        trusted, unlabelled = model.inputs(trusted), model.inputs(unlabelled)

        discriminator_weights = _run_gradient_descent(
            lambda w: (_loss_gradient(trusted, w, 1) + _loss_gradient(unlabelled, w, 0))
            / 2,
            len(trusted),
        )
        trust_score = replace(model, weights=discriminator_weights).score(
            col("features")
        )
        prior = estimate_class_prior(
            _score_histogram(positives, trust_score),
            _score_histogram(corpus, trust_score),
        )
    return replace(
        model, weights=minimise_pu_risk(trusted, unlabelled, prior), prior=prior
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the full text is high quality.

    Null, empty and blank texts are scored with an all-zero feature vector. Rows are scored independently,
    including duplicates and rows with a null id. An existing ``score`` column is overwritten and other columns
    are preserved. Empty input returns an empty result.
    """
    return docs.withColumn("score", model.score(_extract_features(docs.sparkSession)))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` under :func:`score_quality`."""
    return docs.filter(model.score(_extract_features(docs.sparkSession)) >= min_score)

"""Multiclass gradient-boosted trees with early stopping on validation error.

MLlib's GBT classifier is binary, so the sorted classes are recursively split in half and one booster is trained
per split (nested dichotomies; Frank and Kramer, 2004). Five acuity levels need four boosters, each trained only
on the rows of its own classes, which is half the work of one-vs-rest.

MLlib also only supports early stopping on a loss tolerance. This module reads each tree's score from the leaf a row
reaches, so one scan gives the error after every round and a model can predict using the rounds up to its best.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    inline,
    least,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from tierwise.functions.numbers import to_double_array, measured
from tierwise.functions.vectors import active_entries
from tierwise.models.tree_nodes import build_node_matrix, tree_nodes
from tierwise.models.votes import TreeScorer, build_tree_scorer
from tierwise.session import map_concurrently, materialize
from tierwise.sources import files

log = logging.getLogger(__name__)

INPUTS_COL = "inputs"

# MLlib requires finite values. Missing values map to the lower bound so that a single split can isolate them.
_LOWEST, _HIGHEST = -1e30, 1e30
# MLlib samples split points per partition, so partitioning must depend only on the data, never on the core count.
VALUES_PER_TASK = 4_000_000
# Each task sends a histogram per feature and node regardless of its row count. Once this many tasks exist,
# increase their size before adding more. MLlib caches four bytes per value.
TARGET_TASK_COUNT = 64
MAX_VALUES_PER_TASK = 32_000_000
# With this many validation rows even a small gain reduces the error count, so early stopping tends to trigger late.
MANY_VALIDATION_ROWS = 100_000


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. A tree of depth ``d`` has at most ``2 ** d`` leaves."""

    max_rounds: int
    max_depth: int
    learning_rate: float = 0.05
    min_leaf_rows: int = 20
    feature_fraction: float = 1.0
    max_bins: int = 128
    # With a validation set, training stops after this many rounds without improvement.
    patience: int = 50
    seed: int = 42

    def __post_init__(self):
        if min(self.max_rounds, self.max_depth, self.patience) < 1:
            raise ValueError("Rounds, depth and patience must be at least 1.")


class ErrorCurve(NamedTuple):
    """The number of misclassified rows out of ``n_valid`` after each round, until training stops."""

    n_valid: int
    n_wrong: list[int]

    @property
    def best_round(self) -> int:
        """The earliest round with the lowest error (1-based)."""
        return self.n_wrong.index(min(self.n_wrong)) + 1

    @property
    def best_n_correct(self) -> int:
        """The number of correctly classified rows at the best round."""
        return self.n_valid - min(self.n_wrong)

    @property
    def best_accuracy(self) -> float:
        """The accuracy at the best round."""
        return self.best_n_correct / self.n_valid

    def until_stop(self, patience: int) -> "ErrorCurve":
        """Truncate the curve once the error has not improved for ``patience`` rounds."""
        best_index = 0
        for index, n_errors in enumerate(self.n_wrong):
            if n_errors < self.n_wrong[best_index]:
                best_index = index
            if index - best_index >= patience:
                return ErrorCurve(self.n_valid, self.n_wrong[: index + 1])
        return self


class Division(NamedTuple):
    """A binary split of classes into ``lower`` and ``upper`` groups, learned by one booster."""

    lower: tuple[int, ...]
    upper: tuple[int, ...]

    @classmethod
    def of(cls, classes: Sequence[int]) -> "Division":
        """Split ``classes`` into two halves."""
        middle = len(classes) // 2
        return cls(tuple(classes[:middle]), tuple(classes[middle:]))


def build_class_splits(classes: Sequence[int]) -> list[Division]:
    """Recursively halve ``classes`` and return all splits, or an empty list for a single class."""
    if len(classes) < 2:
        return []
    root = Division.of(classes)
    return [root, *build_class_splits(root.lower), *build_class_splits(root.upper)]


def _predict_class(classes: Sequence[int], margins: dict[Division, Column]) -> Column:
    if len(classes) == 1:
        return lit(classes[0])
    split = Division.of(classes)
    return when(margins[split] > 0, _predict_class(split.upper, margins)).otherwise(
        _predict_class(split.lower, margins)
    )


def to_finite_array(columns: Sequence[str]) -> Column:
    """Combine ``columns`` into an array of finite doubles."""
    lower_bound = lit(_LOWEST)
    upper_bound = lit(_HIGHEST)
    return transform(
        to_double_array(columns),
        lambda value: least(greatest(measured(value), lower_bound), upper_bound),
    )


def _choose_task_count(n_values: int) -> int:
    n_small_tasks = min(math.ceil(n_values / VALUES_PER_TASK), TARGET_TASK_COUNT)
    return max(n_small_tasks, math.ceil(n_values / MAX_VALUES_PER_TASK))


def _own_inputs(df: DataFrame, feature_indices: list[int]) -> DataFrame:
    return VectorSlicer(
        inputCol=INPUTS_COL, outputCol="_own_inputs", indices=feature_indices
    ).transform(df)


def _get_sparse_entries(df: DataFrame) -> Column:
    """Return the sparse entries of ``inputs``. Data not used for training may hold these instead of a vector."""
    return (
        active_entries(col(INPUTS_COL))
        if isinstance(df.schema[INPUTS_COL].dataType, VectorUDT)
        else col(INPUTS_COL)
    )


def _predict_margin(scorer: TreeScorer, entries: Column) -> Column:
    def compute_margin(rows: pa.Array) -> pa.Array:
        # Sum tree by tree so that floating-point rounding does not depend on the block size.
        return pa.array(np.concatenate([np.empty(0), *map(sum, scorer(rows))]))

    return arrow_udf(compute_margin, "double")(entries)


@dataclass
class Booster:
    """The GBT model for one class split. ``positions`` maps its feature indices to indices in ``inputs``."""

    spark: SparkSession = field(repr=False)
    model: GBTClassificationModel
    positions: list[int]

    @cached_property
    def nodes(self) -> list[Row]:
        """The nodes of every tree in the ensemble."""
        return tree_nodes(self.spark, self.model)

    @cached_property
    def _node_matrix(self) -> np.ndarray:
        return build_node_matrix(self.spark, self.model)

    @cached_property
    def _weights(self) -> list[float]:
        return self.model.treeWeights

    def reader(self, n_rounds: int) -> TreeScorer:
        """Build a scorer for the contribution of each of the first ``n_rounds`` trees to the upper classes' margin."""
        return build_tree_scorer(
            self._node_matrix, self._weights[:n_rounds], self.positions
        )

    def with_votes(
        self, dataset: DataFrame, output_col: str, n_rounds: int
    ) -> DataFrame:
        """Add an array column with the margin contribution of each of the first ``n_rounds`` trees."""
        scorer = self.reader(n_rounds)

        def score_trees(rows: pa.Array) -> pa.Array:
            return pa.array(
                [row_scores for block in scorer(rows) for row_scores in block.T],
                pa.list_(pa.float64()),
            )

        return dataset.withColumn(
            output_col,
            arrow_udf(score_trees, "array<double>")(_get_sparse_entries(dataset)),
        )

    def with_margin(
        self, dataset: DataFrame, output_col: str, n_rounds: int
    ) -> DataFrame:
        """Add a column with the margin summed over the first ``n_rounds`` trees."""
        return dataset.withColumn(
            output_col,
            _predict_margin(self.reader(n_rounds), _get_sparse_entries(dataset)),
        )


class BoostedTrees(Model):
    """Multiclass model that adds a ``prediction`` column using the first ``n_rounds`` rounds of each booster."""

    def __init__(
        self,
        classes: Sequence[int],
        boosters: Sequence[Booster],
        n_rounds: int,
        curve: ErrorCurve | None = None,
    ):
        super().__init__()
        self.classes = list(classes)
        self.boosters = list(boosters)
        self.n_rounds = n_rounds
        self.curve = curve

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scorers = self._readers(dataset.sparkSession)
        entries = _get_sparse_entries(dataset)
        margins = {
            class_split: _predict_margin(scorer, entries)
            for class_split, scorer in scorers.items()
        }
        return dataset.withColumn("prediction", _predict_class(self.classes, margins))

    def _readers(self, spark: SparkSession) -> dict[Division, TreeScorer]:
        scorers = map_concurrently(
            spark, lambda booster: booster.reader(self.n_rounds), self.boosters
        )
        return dict(zip(build_class_splits(self.classes), scorers, strict=True))

    def error_curve(self, labelled_df: DataFrame, label: str) -> ErrorCurve:
        """Count the errors after every round. Tree scores are summed within each row, so only counts are shuffled."""
        n_rounds = self.n_rounds
        class_paths = {class_label: [] for class_label in self.classes}
        for (lower, upper), scorer in self._readers(labelled_df.sparkSession).items():
            for class_label in lower + upper:
                class_paths[class_label].append((scorer, class_label in upper))

        def count_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Count rows whose class is unknown or where any booster on the path to it predicts the wrong branch."""
            for batch in batches:
                labels = batch[label].to_numpy()
                n_wrong = np.full(
                    n_rounds, np.count_nonzero(~np.isin(labels, list(class_paths)))
                )
                for class_label, path in class_paths.items():
                    rows = batch[INPUTS_COL].filter(pa.array(labels == class_label))
                    for block in zip(*(scorer(rows) for scorer, _ in path)):
                        errors = [
                            (scores.cumsum(axis=0) > 0) != is_upper
                            for scores, (_, is_upper) in zip(block, path)
                        ]
                        n_wrong += np.count_nonzero(np.any(errors, axis=0), axis=1)
                counts = [np.arange(n_rounds), np.full(n_rounds, len(labels)), n_wrong]
                yield pa.record_batch(counts, ["round", "n_valid", "n_wrong"])

        entries = labelled_df.select(
            label, _get_sparse_entries(labelled_df).alias(INPUTS_COL)
        )
        batch_counts = entries.mapInArrow(
            count_errors, "round long, n_valid long, n_wrong long"
        )
        round_totals = sorted(
            batch_counts.groupBy("round").sum("n_valid", "n_wrong").collect()
        )
        return ErrorCurve(
            round_totals[0][1] if round_totals else 0,
            [n_wrong for *_, n_wrong in round_totals],
        )

    def split_positions(self) -> Iterator[int]:
        """Yield the ``inputs`` feature index of every split node in the first ``n_rounds`` rounds."""
        for booster in self.boosters:
            split_nodes = (
                node
                for node in booster.nodes
                if node.left >= 0 and node.tree < self.n_rounds
            )
            yield from (booster.positions[node.feature] for node in split_nodes)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the boosters in MLlib format, along with the classes, round count and feature indices."""

        def save_booster(index: int) -> None:
            self.boosters[index].model.write().overwrite().save(
                files.join(folder, f"booster_{index}")
            )

        map_concurrently(spark, save_booster, range(len(self.boosters)))
        metadata = {
            "classes": self.classes,
            "rounds": self.n_rounds,
            "inputs": [booster.positions for booster in self.boosters],
        }
        files.write_json(spark, files.join(folder, "trees.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedTrees":
        """Load a model written by :meth:`save`."""
        metadata = files.read_json(spark, files.join(folder, "trees.json"))

        def load_booster(index: int) -> Booster:
            model = GBTClassificationModel.load(files.join(folder, f"booster_{index}"))
            return Booster(spark, model, metadata["inputs"][index])

        return cls(
            metadata["classes"],
            map_concurrently(spark, load_booster, range(len(metadata["inputs"]))),
            metadata["rounds"],
        )


class TreeTrainer:
    """Trains boosted trees on id, ``inputs``, ``weight`` and label columns, given the row count of each class.

    MLlib densifies every row, so each booster drops features that are non-zero in fewer than ``min_leaf_rows`` of
    its training rows. No tree could split on those features, so nothing is lost.
    """

    def __init__(
        self, df: DataFrame, id_col: str, label: str, class_counts: Mapping[int, int]
    ):
        self.rows = materialize(df.select(id_col, label, INPUTS_COL, "weight"))
        self.row_id = id_col
        self.label = label
        self.sizes = class_counts
        self.classes = sorted(class_counts)
        entries = self.rows.select(
            label, inline(active_entries(col(INPUTS_COL)))
        ).filter(col("value") != 0)
        self._n_nonzero = entries.groupBy(label, "index").count().collect()
        self._stored: dict[tuple, DataFrame] = {}

    def fit(
        self, settings: TreeSettings, validation: DataFrame | None = None
    ) -> BoostedTrees:
        """Train for ``max_rounds`` rounds, with optional early stopping.

        With a ``validation`` set, training stops once its error has not improved for ``patience`` rounds, and the
        model uses the rounds up to the best. MLlib supports neither this stopping rule nor warm starts, so if a fit
        ends before early stopping triggers, the model is refitted to twice the earliest possible stopping round.
        The fixed seed reproduces the earlier rounds, so the round counts tried do not affect the final model.
        Large validation sets start with a longer fit, since a short one would most likely be discarded.
        """
        if validation is None:
            return self._fit_rounds(settings, settings.max_rounds)
        is_large_validation = validation.count() >= MANY_VALIDATION_ROWS
        n_rounds = min(
            (8 if is_large_validation else 3) * settings.patience, settings.max_rounds
        )
        while True:
            model = self._fit_rounds(settings, n_rounds)
            curve = model.error_curve(validation, self.label).until_stop(
                settings.patience
            )
            if not curve.n_valid:
                raise ValueError("Early stopping needs at least one validation row.")
            earliest_stop = min(
                curve.best_round + settings.patience, settings.max_rounds
            )
            if earliest_stop <= n_rounds:
                return BoostedTrees(
                    self.classes, model.boosters, curve.best_round, curve
                )
            n_rounds = (
                2 * earliest_stop
                if 4 * earliest_stop <= settings.max_rounds
                else settings.max_rounds
            )

    def fit_to_own_stop(self, settings: TreeSettings) -> BoostedTrees:
        """Choose the number of rounds by early stopping on a 20% holdout, then refit on all rows."""
        is_holdout = pmod(xxhash64(lit("stop"), self.row_id), lit(5)) == 0
        train_df = self.rows.filter(~is_holdout)
        holdout_df = self.rows.filter(is_holdout)
        class_counts = dict(train_df.groupBy(self.label).count().collect())
        if (
            settings.max_rounds <= settings.patience
            or class_counts.keys() != self.sizes.keys()
            or holdout_df.isEmpty()
        ):
            return self.fit(settings)
        trial_model = TreeTrainer(train_df, self.row_id, self.label, class_counts).fit(
            settings, holdout_df
        )
        return self._fit_rounds(settings, trial_model.n_rounds)

    def _splittable(self, classes: Sequence[int], min_leaf_rows: int) -> list[int]:
        nonzero_counts = Counter()
        for label, feature_index, count in self._n_nonzero:
            nonzero_counts[feature_index] += count * (label in classes)
        return sorted(
            feature_index
            for feature_index, total in nonzero_counts.items()
            if total >= min_leaf_rows
        ) or [0]

    def _examples(self, class_split: Division, feature_indices: list[int]) -> DataFrame:
        """Return one booster's training data, cached across fits with any round count, depth or learning rate."""
        if (cache_key := (class_split, *feature_indices)) not in self._stored:
            label = col(self.label)
            classes = class_split.lower + class_split.upper
            n_tasks = _choose_task_count(
                sum(self.sizes[class_label] for class_label in classes)
                * len(feature_indices)
            )
            subset_df = self.rows.filter(label.isin(*classes)).repartition(
                n_tasks, self.row_id
            )
            train_df = _own_inputs(
                subset_df.sortWithinPartitions(self.row_id), feature_indices
            ).select(
                "_own_inputs",
                "weight",
                label.isin(*class_split.upper).cast("double").alias("_is_upper"),
            )
            # Materialize to truncate the lineage, which each of the thousands of later jobs would otherwise carry.
            self._stored[cache_key] = materialize(train_df)
        return self._stored[cache_key]

    def _fit_rounds(self, settings: TreeSettings, n_rounds: int) -> BoostedTrees:
        spark = self.rows.sparkSession

        def fit_booster(class_split: Division) -> Booster:
            classifier = GBTClassifier(
                featuresCol="_own_inputs",
                labelCol="_is_upper",
                weightCol="weight",
                maxIter=n_rounds,
                maxDepth=settings.max_depth,
                stepSize=settings.learning_rate,
                minInstancesPerNode=settings.min_leaf_rows,
                featureSubsetStrategy=str(float(settings.feature_fraction)),
                maxBins=settings.max_bins,
                seed=settings.seed,
            )
            feature_indices = self._splittable(
                class_split.lower + class_split.upper, settings.min_leaf_rows
            )
            return Booster(
                spark,
                classifier.fit(self._examples(class_split, feature_indices)),
                feature_indices,
            )

        log.info("Boosting %d rounds on %d rows.", n_rounds, sum(self.sizes.values()))
        return BoostedTrees(
            self.classes,
            map_concurrently(spark, fit_booster, build_class_splits(self.classes)),
            n_rounds,
        )

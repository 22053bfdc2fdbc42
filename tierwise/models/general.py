"""Tier 3: boosted trees over all features, for complaints not seen in training.

The trees take all scalar features and TF-IDF weights as one sparse vector. A tree can split on only a few
terms, so a multinomial logistic regression on the TF-IDF weights adds one score per class. These scores are
cross-fitted on the trees' training rows, so they are as reliable in training as they will be on new visits.
"""

import math
from collections.abc import Mapping
from functools import cached_property, reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    lit,
    pmod,
    rint,
    transform,
    xxhash64,
)

from tierwise.functions.columns import collection_literal, with_pushdown_barrier
from tierwise.functions.vectors import sparse_vector, active_entries
from tierwise.models.boosting import (
    INPUTS_COL,
    BoostedTrees,
    TreeTrainer,
    to_finite_array,
)
from tierwise.models.features import FeatureBuilder, FeatureModel
from tierwise.models.settings import DEFAULT_SETTINGS, ModelSettings, ScorerSettings
from tierwise.models.tfidf import TFIDF_COL
from tierwise.operators.enrich import enrich, with_history
from tierwise.operators.labels import (
    compute_balanced_weight,
    class_index,
    count_rows_per_class,
    filter_valid_labels,
)
from tierwise.roles import VISIT_ROLES, Roles
from tierwise.session import map_concurrently, materialize, run_concurrently
from tierwise.sources import files

_TEXT_SCORES_COL = "_text_scores"
_SCORER_ROWS_PER_TASK = 200_000

TextScorers = Mapping[int | None, LogisticRegressionModel]


def _assign_scorer_fold(roles: Roles, settings: ScorerSettings) -> Column:
    return pmod(xxhash64(lit("part"), roles.id), lit(settings.n_parts))


def fit_text_scorers(
    df: DataFrame,
    features: FeatureModel,
    class_counts: Mapping[int, int],
    settings: ScorerSettings | None,
) -> TextScorers:
    """Fit logistic regressions that predict class probabilities from TF-IDF, using balanced class weights.

    Returns one out-of-fold model per fold, plus a model fitted on all rows under the key None. Rows with the
    same fold, text and label are deduplicated and weighted by their count. The result is empty if there are
    no settings, no terms, fewer than two classes or fewer than two non-empty folds.
    """
    if not settings or not features.term_names or len(class_counts) < 2:
        return {}
    roles = features.roles
    label = col(features.roles.label)
    deduplicated_df = (
        df.groupBy(
            roles.text, roles.label, _assign_scorer_fold(roles, settings).alias("part")
        )
        .count()
        .repartition(
            math.ceil(sum(class_counts.values()) / _SCORER_ROWS_PER_TASK), roles.text
        )
        .sortWithinPartitions(roles.text, roles.label, "part")
    )
    # Set the number of classes explicitly, since a held-out fold may contain every row of a class.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(class_counts)}}
    examples_df = materialize(
        features.weighter.transform(deduplicated_df).select(
            "part",
            TFIDF_COL,
            class_index(label, list(class_counts)).alias(
                "class_index", metadata=label_metadata
            ),
            (col("count") * compute_balanced_weight(label, class_counts)).alias(
                "weight"
            ),
        )
    )

    def fit_excluding_fold(fold: int | None) -> LogisticRegressionModel:
        regression = LogisticRegression(
            featuresCol=TFIDF_COL,
            labelCol="class_index",
            weightCol="weight",
            probabilityCol=_TEXT_SCORES_COL,
            predictionCol="_text_class",
            rawPredictionCol="",
            family="multinomial",
            standardization=False,
            regParam=settings.penalty / sum(class_counts.values()),
            maxIter=settings.max_iterations,
        )
        return regression.fit(examples_df.filter(~col("part").eqNullSafe(fold)))

    folds = [
        None,
        *(row.part for row in examples_df.select("part").distinct().collect()),
    ]
    return (
        dict(
            zip(
                folds,
                map_concurrently(df.sparkSession, fit_excluding_fold, folds),
                strict=True,
            )
        )
        if len(folds) > 2
        else {}
    )


class TreeInputAssembler(Model):
    """Transforms enriched visits into ``inputs``, the feature vector for the trees."""

    def __init__(
        self,
        features: FeatureModel,
        feature_group: str,
        text_scorer: LogisticRegressionModel | None = None,
    ):
        super().__init__()
        self.features = features
        self.group = feature_group
        self.text_scorer = text_scorer
        self.scalar_names = (
            [] if feature_group == "text_only" else features.scalar_names
        )
        self.term_names = [] if feature_group == "no_text" else features.term_names

    @property
    def names(self) -> list[str]:
        """Feature names in vector index order."""
        n_scores = self.text_scorer.numClasses if self.text_scorer else 0
        return (
            self.scalar_names
            + self.term_names
            + [f"text_score_{index}" for index in range(n_scores)]
        )

    @cached_property
    def _indices_and_values(self) -> tuple[Column, Column]:
        """Index and value arrays of the sparse input vector.

        TF-IDF weights are rounded to one decimal place, or MLlib would use all of a term's bins on its lowest weights.
        """
        n_scalars = len(self.scalar_names)
        n_features = len(self.scalar_names + self.term_names)
        size = len(self.names)
        indices = [collection_literal(list(range(n_scalars)), "array<int>")]
        values = [
            (
                to_finite_array(self.scalar_names)
                if n_scalars
                else collection_literal([], "array<double>")
            )
        ]
        if self.term_names:
            terms = active_entries(col(TFIDF_COL))
            indices.append(transform(terms, lambda term: term["index"] + n_scalars))
            values.append(transform(terms, lambda term: rint(term["value"] * 10) / 10))
        if self.text_scorer:
            indices.append(
                collection_literal(list(range(n_features, size)), "array<int>")
            )
            values.append(
                transform(
                    vector_to_array(_TEXT_SCORES_COL),
                    lambda score: rint(score * 1000) / 1000,
                )
            )
        return concat(*indices), concat(*values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.from_features(self.features.transform(dataset))

    def from_features(self, features: DataFrame) -> DataFrame:
        """Assemble ``inputs`` from precomputed features."""
        # Trees need at least one input, even if it is a constant.
        return self._with_inputs(
            features, sparse_vector(max(len(self.names), 1), *self._indices_and_values)
        )

    def for_scoring(self, dataset: DataFrame) -> DataFrame:
        """Build ``inputs`` as (index, value) entries, which are cheaper than a vector and sufficient for scoring."""
        indices, values = self._indices_and_values
        entries = arrays_zip(indices.alias("index"), values.alias("value"))
        return self._with_inputs(self.features.transform(dataset), entries)

    def _with_inputs(self, features: DataFrame, inputs: Column) -> DataFrame:
        scored_df = (
            self.text_scorer.transform(features) if self.text_scorer else features
        )
        return scored_df.select(
            *self.features.roles.carried(scored_df.columns),
            with_pushdown_barrier(inputs).alias(INPUTS_COL),
        )


class GeneralModel(Model):
    """Outputs a ``prediction`` for each enriched visit, along with its id, text and label (if present)."""

    def __init__(self, inputs: TreeInputAssembler, trees: BoostedTrees):
        super().__init__()
        self.inputs = inputs
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.trees.transform(self.inputs.for_scoring(dataset)).drop(INPUTS_COL)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the feature model, the text scorer and the trees."""
        scorer = self.inputs.text_scorer
        run_concurrently(
            spark,
            lambda: self.inputs.features.save(spark, files.join(folder, "features")),
            lambda: (
                scorer.write().overwrite().save(files.join(folder, "text_scorer"))
                if scorer
                else None
            ),
            lambda: self.trees.save(spark, files.join(folder, "trees")),
        )
        state = {"feature_group": self.inputs.group, "scores_text": scorer is not None}
        files.write_json(spark, files.join(folder, "general.json"), state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GeneralModel":
        """Load a model written by :meth:`save`."""
        state = files.read_json(spark, files.join(folder, "general.json"))
        features, scorer, trees = run_concurrently(
            spark,
            lambda: FeatureModel.load(spark, files.join(folder, "features")),
            lambda: (
                LogisticRegressionModel.load(files.join(folder, "text_scorer"))
                if state["scores_text"]
                else None
            ),
            lambda: BoostedTrees.load(spark, files.join(folder, "trees")),
        )
        return cls(TreeInputAssembler(features, state["feature_group"], scorer), trees)


class GeneralClassifier(Estimator):
    """Fits features and trees on materialized, enriched visits, using balanced class weights.

    ``validation`` is used only for early stopping; without it, the stopping point is chosen from the training
    data. Pass ``features`` and their ``text_scorers`` to reuse models already fitted on the same rows.
    If ``history`` is provided, the training visits should omit its columns, which are joined only where
    they are needed.
    """

    def __init__(
        self,
        settings: ModelSettings = DEFAULT_SETTINGS,
        roles: Roles = VISIT_ROLES,
        validation: DataFrame | None = None,
        features: FeatureModel | None = None,
        history: DataFrame | None = None,
        text_scorers: TextScorers | None = None,
    ):
        super().__init__()
        self.settings = settings
        self.roles = roles
        self.validation = validation
        self.features = features
        self.history = history
        self.text_scorers = text_scorers

    def prepare(self, dataset: DataFrame) -> tuple[TreeInputAssembler, TreeTrainer]:
        """Run the fitting steps that do not depend on the tree hyperparameters."""
        roles, settings = self.roles, self.settings
        labeled_df = filter_valid_labels(dataset, roles)
        if not (class_counts := count_rows_per_class(labeled_df, roles)):
            raise ValueError("There are no rows with a valid label to train on.")

        # Flags need no fitting, and Spark eliminates a join whose columns are unused.
        features = self.features or FeatureBuilder(settings.text, roles).fit(
            enrich(labeled_df, None, self.history, roles)
        )
        assembler = TreeInputAssembler(features, settings.feature_group)
        sample_df = self._tree_rows(labeled_df, class_counts)
        enriched_sample_df = with_history(sample_df, self.history, roles)
        if settings.text_scorer and assembler.term_names:
            assembler, examples_df = self._cross_fitted(
                assembler, labeled_df, enriched_sample_df, class_counts
            )
        else:
            examples_df = assembler.transform(enriched_sample_df)

        class_counts = (
            class_counts
            if sample_df is labeled_df
            else count_rows_per_class(sample_df, roles)
        )
        weighted_df = examples_df.withColumn(
            "weight", compute_balanced_weight(col(roles.label), class_counts)
        )
        return assembler, TreeTrainer(weighted_df, roles.id, roles.label, class_counts)

    def _tree_rows(self, df: DataFrame, class_counts: Mapping[int, int]) -> DataFrame:
        """Downsample large classes deterministically by id hash, keeping all rows of small classes."""
        limit = self.settings.tree_rows_per_class
        if limit is None or max(class_counts.values()) <= limit:
            return df
        class_size = lit(list(class_counts.values()))[
            class_index(col(self.roles.label), list(class_counts))
        ]
        return df.filter(
            pmod(xxhash64(lit("sample"), self.roles.id), class_size) < limit
        )

    def _cross_fitted(
        self,
        inputs: TreeInputAssembler,
        df: DataFrame,
        sample_df: DataFrame,
        class_counts: Mapping[int, int],
    ) -> tuple[TreeInputAssembler, DataFrame]:
        """Return an assembler with a text scorer fitted on all rows, and sample vectors with out-of-fold scores."""
        scorers = self.text_scorers or fit_text_scorers(
            df, inputs.features, class_counts, self.settings.text_scorer
        )
        if not scorers:
            return inputs, inputs.transform(sample_df)
        assemblers = {
            fold: TreeInputAssembler(inputs.features, inputs.group, scorer)
            for fold, scorer in scorers.items()
        }
        final_assembler = assemblers.pop(None)
        row_fold = _assign_scorer_fold(self.roles, self.settings.text_scorer)
        features = materialize(inputs.features.transform(sample_df))
        fold_dfs = [
            assembler.from_features(features.filter(row_fold == fold))
            for fold, assembler in assemblers.items()
        ]
        return final_assembler, reduce(DataFrame.union, fold_dfs)

    def _fit(self, dataset: DataFrame) -> GeneralModel:
        assembler, trainer = self.prepare(dataset)
        if self.validation is None:
            return GeneralModel(
                assembler, trainer.fit_to_own_stop(self.settings.general)
            )
        validation_df = materialize(
            assembler.for_scoring(filter_valid_labels(self.validation, self.roles))
        )
        return GeneralModel(
            assembler, trainer.fit(self.settings.general, validation_df)
        )

    def predict_held_out(
        self, train_df: DataFrame, held_out_df: DataFrame
    ) -> DataFrame:
        """Fit with ``held_out_df`` as the validation set, then score it, computing its features only once."""
        assembler, trainer = self.prepare(train_df)
        examples_df = materialize(assembler.for_scoring(held_out_df))
        return (
            trainer.fit(
                self.settings.general, filter_valid_labels(examples_df, self.roles)
            )
            .transform(examples_df)
            .drop(INPUTS_COL)
        )

"""Feature pipeline that is fitted on training data only and applied unchanged to other data."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, inline, lit

from tierwise.functions.columns import collection_literal, named, quoted
from tierwise.functions.numbers import measured
from tierwise.functions.vectors import active_entries
from tierwise.models.encoder import FrequencyEncoder, FrequencyEncoderModel
from tierwise.models.imputer import MedianImputer, MedianImputerModel
from tierwise.models.tfidf import TFIDF_COL, Term, TfidfVectorizer, TermWeighterModel
from tierwise.operators.categories import compute_out_of_fold_frequencies
from tierwise.operators.enrich import build_derived_columns
from tierwise.operators.folds import N_FOLDS
from tierwise.operators.medians import compute_out_of_fold_medians
from tierwise.operators.terms import TextSettings, build_out_of_fold_vocabularies
from tierwise.roles import VISIT_ROLES, Roles
from tierwise.session import map_concurrently, materialize, run_concurrently
from tierwise.sources import files

FEATURES_COL = "features"
_NUMERIC_ROLES = ("vital", "numeric", "flag")


class FeatureModel(Model):
    """Transforms enriched visits into features.

    The output contains the id, the label (if present) and the text, followed by the ``scalar_names``
    columns in order and the sparse ``tfidf`` vector. Input columns are fixed at fit time: columns
    absent at transform time are treated as null, and extra columns are ignored.
    """

    def __init__(
        self,
        roles: Roles,
        numbers: Sequence[str],
        imputer: MedianImputerModel,
        encoder: FrequencyEncoderModel,
        weighter: TermWeighterModel,
    ):
        super().__init__()
        self.roles = roles
        self.numbers = list(numbers)
        self.imputer = imputer
        self.encoder = encoder
        self.weighter = weighter
        self._derived = build_derived_columns(self.numbers, roles)
        self.scalar_names = list(
            dict.fromkeys([*self.numbers, *self._derived, *encoder.output_columns])
        )
        self.term_names = [
            f"{TFIDF_COL}_{index}" for index in range(len(weighter.terms))
        ]
        self.feature_names = self.scalar_names + self.term_names

    def _as_fitted(self, dataset: DataFrame) -> DataFrame:
        """Align with the training schema: add missing inputs as nulls and cast categorical and text inputs to string."""
        dtypes = dict(dataset.dtypes)
        aligned_cols = {
            name: lit(None).cast("double")
            for name in self.numbers
            if name not in dtypes
        }
        for name in [*self.encoder.columns, self.roles.text]:
            if dtypes.get(name) != "string":
                aligned_cols[name] = (
                    named(name) if name in dtypes else lit(None)
                ).cast("string")
        return dataset.withColumns(aligned_cols) if aligned_cols else dataset

    def _transform(self, dataset: DataFrame) -> DataFrame:
        aligned_df = self._as_fitted(dataset)
        scalars_df = self.imputer.transform(
            self.encoder.transform(aligned_df)
        ).withColumns(self._derived)
        passthrough_cols = self.roles.carried(aligned_df.columns)
        return self.weighter.transform(scalars_df).select(
            *passthrough_cols, *map(quoted, self.scalar_names), TFIDF_COL
        )

    def assemble(self, features: DataFrame) -> DataFrame:
        """Add the ``features`` vector column, with NaN for missing values and a feature name for each index."""
        columns = [quoted(name) for name in self.scalar_names] + (
            [TFIDF_COL] if self.term_names else []
        )
        return VectorAssembler(
            inputCols=columns, outputCol=FEATURES_COL, handleInvalid="keep"
        ).transform(features)

    def entries(self, assembled_df: DataFrame) -> DataFrame:
        """Return one row per id and non-zero feature. Missing values count as non-zero and appear as null."""
        feature_name = collection_literal(self.feature_names, "array<string>")[
            col("index")
        ]
        return (
            assembled_df.select(
                self.roles.id, inline(active_entries(col(FEATURES_COL)))
            )
            .filter(col("value") != 0)
            .select(
                self.roles.id,
                feature_name.alias("feature_name"),
                measured(col("value")).alias("feature_value"),
            )
        )

    def with_max_terms(self, max_terms: int) -> "FeatureModel":
        """Return a copy with the vocabulary truncated to ``max_terms``, without refitting."""
        return FeatureModel(
            self.roles,
            self.numbers,
            self.imputer,
            self.encoder,
            self.weighter.cut(max_terms),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the medians, category frequencies, vocabulary and IDF values."""
        self.encoder.shares.write.mode("overwrite").parquet(
            files.join(folder, "category_shares")
        )
        state = {
            "roles": asdict(self.roles),
            "numbers": self.numbers,
            "categories": self.encoder.columns,
            "medians": self.imputer.medians,
            "max_words": self.weighter.max_words,
            "terms": [entry._asdict() for entry in self.weighter.terms],
        }
        files.write_json(spark, files.join(folder, "features.json"), state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureModel":
        """Load a model written by :meth:`save`."""
        state = files.read_json(spark, files.join(folder, "features.json"))
        roles = Roles.from_dict(state["roles"])
        frequencies_df = spark.read.parquet(files.join(folder, "category_shares"))
        return cls(
            roles,
            state["numbers"],
            MedianImputerModel(state["medians"]),
            FrequencyEncoderModel(frequencies_df, state["categories"], roles.id),
            TermWeighterModel(
                roles.text,
                [Term(**entry) for entry in state["terms"]],
                state["max_words"],
            ),
        )


class FeatureBuilder(Estimator):
    """Fits medians, category frequencies and the vocabulary on enriched training rows.

    Ids, the label, outcomes and dropped columns are never used as features, and features with missing
    input columns are skipped. The three estimators are fitted concurrently, each reading only a few columns.
    """

    def __init__(self, text: TextSettings = TextSettings(), roles: Roles = VISIT_ROLES):
        super().__init__()
        self.text = text
        self.roles = roles

    def _with_text(self, dataset: DataFrame) -> DataFrame:
        return (
            dataset
            if self.roles.text in dataset.columns
            else dataset.withColumn(self.roles.text, lit(""))
        )

    def _fit(self, dataset: DataFrame) -> FeatureModel:
        roles, df = self.roles, self._with_text(dataset)
        estimators = [
            MedianImputer(roles.vitals),
            FrequencyEncoder(roles.columns(df.schema, "category"), roles.id),
            TfidfVectorizer(roles.text, self.text),
        ]
        models = map_concurrently(
            df.sparkSession, lambda estimator: estimator.fit(df), estimators
        )
        return FeatureModel(roles, roles.columns(df.schema, *_NUMERIC_ROLES), *models)

    def fit_outside_folds(
        self, folds_df: DataFrame, n_folds: int = N_FOLDS
    ) -> dict[int, FeatureModel]:
        """Fit a model for each fold on the remaining folds, using no more scans than a single ``fit``."""
        roles = self.roles
        spark = folds_df.sparkSession
        df = self._with_text(folds_df)
        schema = df.drop("fold").schema
        categorical_cols = roles.columns(schema, "category")
        medians, frequencies_df, term_rows = run_concurrently(
            spark,
            lambda: compute_out_of_fold_medians(
                df, roles.columns(schema, "vital"), n_folds
            ),
            lambda: materialize(
                compute_out_of_fold_frequencies(df, categorical_cols, n_folds)
            ),
            lambda: build_out_of_fold_vocabularies(
                df, roles.text, n_folds, self.text
            ).collect(),
        )

        def build_fold_model(fold: int) -> FeatureModel:
            fold_frequencies_df = frequencies_df.withColumn(
                "share", element_at("shares", fold)
            ).drop("shares")
            fold_terms = [
                Term(row.term, row.n_occurrences, row.idf)
                for row in term_rows
                if row.fold == fold
            ]
            return FeatureModel(
                roles,
                roles.columns(schema, *_NUMERIC_ROLES),
                MedianImputerModel(medians[fold]),
                FrequencyEncoderModel(
                    fold_frequencies_df.filter(col("share") > 0),
                    categorical_cols,
                    roles.id,
                ),
                TermWeighterModel(roles.text, fold_terms, self.text.max_words),
            )

        return dict(zip(medians, map_concurrently(spark, build_fold_model, medians)))

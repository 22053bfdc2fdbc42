"""Three-tier cascade of the lookup, specialist model and general model."""

from collections.abc import Collection
from dataclasses import asdict
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tierwise.functions.columns import quoted
from tierwise.models.general import GeneralClassifier, GeneralModel
from tierwise.models.lookup import Router, RouterModel
from tierwise.models.settings import DEFAULT_SETTINGS, ModelSettings
from tierwise.models.specialist import SpecialistClassifier, SpecialistModel
from tierwise.operators.enrich import enrich, with_history
from tierwise.operators.labels import filter_valid_labels
from tierwise.operators.lookup import GENERAL_TIER, LOOKUP_TIER, SPECIALIST_TIER
from tierwise.roles import VISIT_ROLES, Roles
from tierwise.session import map_concurrently, materialize
from tierwise.sources import files

_SAVED_MODELS_BY_TIER = {
    SPECIALIST_TIER: ("specialist", SpecialistModel),
    GENERAL_TIER: ("general", GeneralModel),
}


def route_visits(router: RouterModel, visits: DataFrame) -> DataFrame:
    """Assign each visit to a tier. The result should be materialized.

    Only visits that need a model keep their input columns, in the ``_visit`` struct.
    """
    roles, columns = router.roles, visits.columns
    key_cols = [name for name in (roles.id, roles.label) if name in columns]
    visit_struct = when(col("tier") != LOOKUP_TIER, struct(*map(quoted, columns)))
    return router.transform(visits).select(
        *key_cols, "tier", "lookup_label", visit_struct.alias("_visit")
    )


class CascadeModel(Model):
    """Computes ``tier``, ``lookup_label`` and ``prediction`` for each enriched visit.

    Visits are routed first, so each model scores only the visits in its tier. ``models`` maps tiers 2 and 3
    to their models. A visit routed to a tier with no model gets a null prediction for downstream checks to catch.
    """

    def __init__(self, router: RouterModel, models: dict[int, Model]):
        super().__init__()
        self.router = router
        self.models = models

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict(dataset)

    def predict(self, visits: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Route and score visits. If ``history`` is passed separately, join it only to visits that need a model."""
        return self.score_routed(
            materialize(route_visits(self.router, visits)), history
        )

    def score_routed(
        self, routed_df: DataFrame, history: DataFrame | None = None
    ) -> DataFrame:
        """Score visits already routed by :func:`route_visits` with this cascade's router."""
        passthrough_cols = self.router.roles.carried(routed_df.columns)
        no_model_df = routed_df.filter(~col("tier").isin(*self.models))
        tier_dfs = [
            no_model_df.drop("_visit").withColumn("prediction", col("lookup_label"))
        ]
        for tier, model in self.models.items():
            visits = routed_df.filter(col("tier") == tier).select("_visit.*")
            scored_df = model.transform(
                with_history(visits, history, self.router.roles)
            )
            tier_dfs.append(
                scored_df.select(
                    *passthrough_cols,
                    lit(tier),
                    lit(None),
                    col("prediction").cast("int")
                )
            )
        return reduce(DataFrame.union, tier_dfs)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save all tiers. The lookup table includes both the lookup labels and the ambiguous texts."""

        def save_tier(tier: int) -> None:
            if tier == LOOKUP_TIER:
                self.router.entries.write.mode("overwrite").parquet(
                    files.join(folder, "lookup")
                )
            else:
                self.models[tier].save(
                    spark, files.join(folder, _SAVED_MODELS_BY_TIER[tier][0])
                )

        map_concurrently(spark, save_tier, [LOOKUP_TIER, *self.models])
        state = {
            "roles": asdict(self.router.roles),
            "modelled_tiers": list(self.models),
        }
        files.write_json(spark, files.join(folder, "cascade.json"), state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CascadeModel":
        """Load a model written by :meth:`save`. The training data is not required."""
        state = files.read_json(spark, files.join(folder, "cascade.json"))

        def load_tier(tier: int) -> Model:
            if tier == LOOKUP_TIER:
                return RouterModel(
                    spark.read.parquet(files.join(folder, "lookup")),
                    Roles.from_dict(state["roles"]),
                )
            subfolder, model_cls = _SAVED_MODELS_BY_TIER[tier]
            return model_cls.load(spark, files.join(folder, subfolder))

        router, *models = map_concurrently(
            spark, load_tier, [LOOKUP_TIER, *state["modelled_tiers"]]
        )
        return cls(router, dict(zip(state["modelled_tiers"], models)))


class CascadeClassifier(Estimator):
    """Fits all tiers on enriched visits. The input is scanned repeatedly, so it should be materialized.

    The specialist is trained on visits with ambiguous text, and is skipped if there are none.
    The general model is trained on all visits. Either can be replaced by any estimator whose model
    preserves the id and label and adds ``prediction``.

    If ``history`` is provided, the visits should omit its columns, which are joined only where a model needs them.
    A custom general estimator must then perform that join itself.
    """

    def __init__(
        self,
        settings: ModelSettings = DEFAULT_SETTINGS,
        roles: Roles = VISIT_ROLES,
        specialist: Estimator | None = None,
        general: Estimator | None = None,
        history: DataFrame | None = None,
    ):
        super().__init__()
        self.roles = roles
        self.specialist = specialist or SpecialistClassifier(settings.specialist, roles)
        self.general = general or GeneralClassifier(settings, roles, history=history)
        self.history = history

    def _fit(self, dataset: DataFrame) -> CascadeModel:
        return self._fit_tiers(
            dataset, Router(self.roles).fit(dataset), [SPECIALIST_TIER, GENERAL_TIER]
        )

    def fit_predict(self, train_df: DataFrame, visits: DataFrame) -> DataFrame:
        """Score ``visits``, training models only for the tiers they are routed to."""
        router = Router(self.roles).fit(train_df)
        routed_df = materialize(route_visits(router, visits))
        required_tiers = {
            row.tier for row in routed_df.select("tier").distinct().collect()
        } - {LOOKUP_TIER}
        return self._fit_tiers(train_df, router, sorted(required_tiers)).score_routed(
            routed_df, self.history
        )

    def _fit_tiers(
        self, dataset: DataFrame, router: RouterModel, tiers: Collection[int]
    ) -> CascadeModel:
        labeled_df = filter_valid_labels(dataset, self.roles)

        def fit_tier(tier: int) -> Model | None:
            if tier == GENERAL_TIER:
                return self.general.fit(labeled_df)
            ambiguous_df = materialize(router.ambiguous(labeled_df))
            return (
                None
                if ambiguous_df.isEmpty()
                else self.specialist.fit(
                    enrich(ambiguous_df, None, self.history, self.roles)
                )
            )

        models = zip(tiers, map_concurrently(labeled_df.sparkSession, fit_tier, tiers))
        return CascadeModel(
            router, {tier: model for tier, model in models if model is not None}
        )

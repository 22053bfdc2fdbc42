"""Tier 1: exact-match lookup on complaint text, which also routes each visit to a tier."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tierwise.operators.joins import KeyedTable, estimate_row_bytes
from tierwise.operators.labels import count_rows_per_class
from tierwise.operators.lookup import GENERAL_TIER, SPECIALIST_TIER, build_lookup
from tierwise.roles import VISIT_ROLES, Roles
from tierwise.session import materialize, run_concurrently


class RouterModel(Model):
    """Adds ``tier``, ``lookup_label`` (tier 1 only) and ``n_seen``, the number of training rows with the same text.

    ``entries`` is the materialized lookup table. It grows with the data and is never collected.
    """

    def __init__(self, entries: DataFrame, roles: Roles = VISIT_ROLES):
        super().__init__()
        self.entries = entries
        self.roles = roles
        routes_df = entries.select(
            roles.text, "tier", "lookup_label", col("n_rows").alias("n_seen")
        )
        bytes_by_tier = dict(
            routes_df.groupBy("tier")
            .agg(F.sum(estimate_row_bytes(routes_df)))
            .collect()
        )
        ambiguous_df = routes_df.filter(col("tier") == SPECIALIST_TIER).select(
            roles.text, "tier"
        )
        self._routes = KeyedTable(routes_df, [roles.text], sum(bytes_by_tier.values()))
        self._ambiguous = KeyedTable(
            ambiguous_df, [roles.text], bytes_by_tier.get(SPECIALIST_TIER, 0)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._routes.attach(dataset, self.roles.id).fillna(
            {"tier": GENERAL_TIER, "n_seen": 0}
        )

    def ambiguous(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose text had multiple labels in training, joining only the ambiguous lookup entries."""
        return (
            self._ambiguous.attach(df, self.roles.id)
            .filter(isnotnull("tier"))
            .drop("tier")
        )


class Router(Estimator):
    """Builds the lookup table by counting training labels per complaint text."""

    def __init__(self, roles: Roles = VISIT_ROLES):
        super().__init__()
        self.roles = roles

    def _fit(self, dataset: DataFrame) -> RouterModel:
        return RouterModel(materialize(build_lookup(dataset, self.roles)), self.roles)


class LookupBaselineModel(Model):
    """Adds ``prediction``: the lookup label if available, otherwise ``fallback``."""

    def __init__(self, router: RouterModel, fallback: int | None):
        super().__init__()
        self.router = router
        self.fallback = fallback

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.router.transform(dataset).withColumn(
            "prediction", coalesce("lookup_label", lit(self.fallback))
        )


class LookupBaseline(Estimator):
    """Lookup-only baseline that falls back to the majority class, breaking ties by lowest label."""

    def __init__(self, roles: Roles = VISIT_ROLES):
        super().__init__()
        self.roles = roles

    def _fit(self, dataset: DataFrame) -> LookupBaselineModel:
        router, class_counts = run_concurrently(
            dataset.sparkSession,
            lambda: Router(self.roles).fit(dataset),
            lambda: count_rows_per_class(dataset, self.roles),
        )
        return LookupBaselineModel(
            router, max(class_counts, key=class_counts.get, default=None)
        )

"""Sample a corpus to match target token shares by source, language, topic or any other columns.

The corpus is aggregated into *cells*, one per combination of values in those columns. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), rescales the cell weights to each column's target marginal in turn
until they converge. A cell's weight, capped at 1 throughout the fit, is the sampling probability of its documents.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tierwise.functions.columns import collection_literal, named, sum_or_zero
from tierwise.llm.corpus import row_hash, uniform
from tierwise.llm.runtime import Materializer, keep, workspace
from tierwise.operators.joins import KeyedTable

# Relative weights by value, or an exponent on each value's token count: 1 preserves the shares, 0 makes them uniform.
Target = Mapping[str, float] | float

TOLERANCE = 1e-6
MAX_SWEEPS = 200
# Up to this many cells (a few numbers each) are raked on the driver. Larger inputs use Spark, with the same result.
MAX_LOCAL_CELLS = 500_000

_MIN_WEIGHT, _MAX_WEIGHT = 1e-100, 1e100


def _category_value(column: str) -> Column:
    return coalesce(named(column).cast("string"), lit(""))


def _cell(columns: list[str]) -> Column:
    return xxhash64(*(xxhash64(_category_value(column)) for column in columns))


def _compute_marginal(cells_df: DataFrame, place: int, target: Target) -> DataFrame:
    """Return the ``available`` tokens and target ``share`` for each value of the column at index ``place``."""
    value = col("values")[place].alias("value")
    available = F.sum("n_tokens").alias("available")
    if isinstance(target, Mapping):
        if not all(0 <= share < np.inf for share in target.values()):
            raise ValueError("Target weights must be finite and not negative.")
        share = zeroifnull(
            try_element_at(
                collection_literal(dict(target), "map<string, double>"), col("value")
            )
        )
    else:
        share = F.pow("available", lit(target))
    return (
        cells_df.filter(col("n_tokens") > 0)
        .groupBy(value)
        .agg(available)
        .withColumn("share", share)
    )


def _allocate_quotas(marginal_df: DataFrame, budget: float) -> DataFrame:
    """Allocate each value a ``quota`` of the token budget, redistributing any shortfall in proportion to share."""
    scale = 0.0
    share = col("share")
    available = col("available")
    while True:
        is_capped = scale * share >= available
        capped_tokens, uncapped_share = marginal_df.agg(
            sum_or_zero(when(is_capped, available)), F.sum(when(~is_capped, share))
        ).first()
        if not uncapped_share or (budget - capped_tokens) / uncapped_share <= scale:
            return marginal_df.select(
                "value", least(available, scale * share).alias("quota")
            )
        scale = (budget - capped_tokens) / uncapped_share


def _join_marginal(
    cells_df: DataFrame, place: int, marginal_df: DataFrame
) -> DataFrame:
    keyed_df = cells_df.withColumn("value", col("values")[place])
    return (
        KeyedTable.build(marginal_df, ["value"]).attach(keyed_df, "cell").drop("value")
    )


def _rake_in_memory(cells_df: DataFrame, n_columns: int) -> DataFrame:
    group_keys = [
        xxhash64(col("values")[i]).alias(f"group{i}") for i in range(n_columns)
    ]
    table = cells_df.select("*", *group_keys).drop("values").toArrow().sort_by("cell")
    token_counts = table["n_tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    marginals = [
        (
            np.unique(table[f"group{i}"], return_inverse=True)[1],
            table[f"quota{i}"].to_numpy(),
        )
        for i in range(n_columns)
    ]
    for _ in range(MAX_SWEEPS):
        max_error = 0.0
        for group_ids, quotas in marginals:
            factors = (
                quotas
                / np.bincount(group_ids, token_counts * np.minimum(weights, 1))[
                    group_ids
                ]
            )
            weights = np.clip(weights * factors, _MIN_WEIGHT, _MAX_WEIGHT)
            max_error = np.abs(factors - 1).max(initial=max_error)
        if max_error <= TOLERANCE:
            break
    return cells_df.sparkSession.createDataFrame(
        pa.table({"cell": table["cell"], "weight": weights})
    )


def _rake_in_spark(
    cells_df: DataFrame, n_columns: int, materialize: Materializer
) -> DataFrame:
    expected_tokens = F.sum(col("n_tokens") * least("weight", lit(1.0))).alias(
        "expected"
    )
    updated_weight = least(
        greatest(col("weight") * col("factor"), lit(_MIN_WEIGHT)), lit(_MAX_WEIGHT)
    )
    for _ in range(MAX_SWEEPS):
        max_error = 0.0
        for i in range(n_columns):
            expected_df = cells_df.groupBy(col("values")[i].alias("value")).agg(
                expected_tokens
            )
            factors_df = _join_marginal(cells_df, i, expected_df).withColumn(
                "factor", col(f"quota{i}") / col("expected")
            )
            cells_df = materialize(
                factors_df.withColumn("weight", updated_weight).drop("expected")
            )
            max_error = max(
                max_error, cells_df.agg(F.max(F.abs(col("factor") - 1))).first()[0]
            )
        if max_error <= TOLERANCE:
            break
    return cells_df.select("cell", "weight")


def build_mixture_plan(
    docs: DataFrame, targets: Mapping[str, Target], tokens: str, fraction: float
) -> DataFrame:
    """Return one row per ``cell`` with its ``values`` (in ``targets`` order), ``n_tokens`` and ``probability``.

    In expectation, the sample contains ``fraction`` of the tokens in all eligible cells, distributed according
    to ``targets``. Values omitted from a mapping are not eligible. Sampling is without replacement, so a value
    with too few tokens for its share is included in full. If targets conflict, the last column is matched best.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError(
            "Give at least one target, and a fraction above 0 and at most 1."
        )
    columns = list(targets)
    n_tokens = greatest(named(tokens).cast("long"), lit(0))
    with workspace(docs.sparkSession) as materialize:
        group_keys = _cell(columns).alias("cell"), array(
            *map(_category_value, columns)
        ).alias("values")
        cells_df = eligible_df = materialize(
            docs.groupBy(*group_keys).agg(F.sum(n_tokens).alias("n_tokens"))
        )
        for i, target in enumerate(targets.values()):
            if isinstance(target, Mapping):
                eligible_df = eligible_df.filter(
                    col("values")[i].isin([str(key) for key in target if target[key]])
                )
        budget = fraction * eligible_df.agg(sum_or_zero("n_tokens")).first()[0]
        rake_input_df = eligible_df.filter(col("n_tokens") > 0).withColumn(
            "weight", lit(float(fraction))
        )
        fits_in_memory = rake_input_df.count() <= MAX_LOCAL_CELLS
        for i, target in enumerate(targets.values()):
            quotas_df = _allocate_quotas(
                _compute_marginal(eligible_df, i, target), budget
            ).withColumnRenamed("quota", f"quota{i}")
            rake_input_df = _join_marginal(rake_input_df, i, quotas_df)
        weights_df = (
            _rake_in_memory(rake_input_df, len(columns))
            if fits_in_memory
            else _rake_in_spark(rake_input_df, len(columns), materialize)
        )
        probability = least(zeroifnull("weight"), lit(1.0)).alias("probability")
        return keep(
            cells_df.join(weights_df, "cell", "left").select(
                *cells_df.columns, probability
            )
        )


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens: str,
    fraction: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Add each document's sampling ``probability`` from :func:`build_mixture_plan` and a ``sampled`` flag.

    ``targets`` maps column names to their targets, and ``tokens`` names the token count column. Sampling uses
    a hash of the seed, id and text, so it is deterministic across clusters and duplicate rows get the same result.

    Nulls in a target column are treated as empty strings. Null or negative token counts are treated as 0, and
    cells with no tokens are never sampled. Input columns are preserved unless they share a name with an output
    column. Empty input returns an empty result.
    """
    plan = KeyedTable.build(
        build_mixture_plan(docs, targets, tokens, fraction).select(
            "cell", "probability"
        ),
        ["cell"],
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("probability", "sampled")
    ]
    packed_df = docs.select(
        struct(*map(named, passthrough_cols)).alias("document"),
        _cell(list(targets)).alias("cell"),
        uniform(lit(seed), row_hash()).alias("draw"),
    )
    is_sampled = col("draw") < col("probability")
    return plan.attach(packed_df, "draw").select(
        "document.*", "probability", is_sampled.alias("sampled")
    )

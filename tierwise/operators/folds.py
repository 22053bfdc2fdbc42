"""Deterministic stratified k-fold assignment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    lit,
    md5,
    row_number,
    substring,
)

from tierwise.functions.columns import quoted
from tierwise.operators.labels import filter_valid_labels
from tierwise.roles import VISIT_ROLES, Roles

N_FOLDS = 5
SEED = 42
_BUCKET_DIGITS = 3


def assign_folds(
    visits: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    roles: Roles = VISIT_ROLES,
) -> DataFrame:
    """The rows with a valid label, each with a ``fold`` from 1 to ``n_folds``.

    Rows are ordered by label and then by the MD5 of ``<seed>:<id>``, and dealt out in turn, so fold
    sizes differ by at most one, overall and within each label. No label is sorted in one task:
    the hash's leading digits cut it into 4,096 even buckets, and a row's place is its place in
    its bucket plus the sizes of all earlier buckets. Only those sizes are broadcast.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    id_hash = md5(concat(lit(f"{seed}:"), col(roles.id).cast("string")))
    hashed_df = (
        filter_valid_labels(visits, roles)
        .withColumn("_hash", id_hash)
        .withColumn("_bucket", substring("_hash", 1, _BUCKET_DIGITS))
    )
    bucket_keys = ["_bucket", roles.label]
    bucket_offset = F.sum("count").over(Window.orderBy(roles.label, "_bucket")) - col(
        "count"
    )
    offsets = (
        hashed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, bucket_offset.alias("_offset"))
    )
    fold = (col("_offset") + col("_place") - 1) % n_folds + 1
    return (
        hashed_df.withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(*bucket_keys).orderBy("_hash", roles.id)
            ),
        )
        .join(broadcast(offsets), bucket_keys, "left")
        .select(*map(quoted, visits.columns), fold.cast("int").alias("fold"))
    )


def split_fold(folds_df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for a fold, dropping ``fold`` because it is not a feature."""
    is_validation = col("fold") == fold
    return folds_df.filter(~is_validation).drop("fold"), folds_df.filter(
        is_validation
    ).drop("fold")


def build_out_of_fold_counts(n_folds: int) -> list[Column]:
    """Build one ``outside_<k>`` aggregate per fold, counting the group's rows in all other folds."""
    return [
        count_if(col("fold") != fold).alias(name)
        for fold, name in get_out_of_fold_count_names(n_folds).items()
    ]


def get_out_of_fold_count_names(n_folds: int) -> dict[int, str]:
    """Return the out-of-fold count column name for each fold."""
    return {fold: f"outside_{fold}" for fold in range(1, n_folds + 1)}

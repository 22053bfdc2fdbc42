"""Cross-validation of the lookup baseline, for all folds in one pass.

The baseline predicts a text's label if it has exactly one in the training rows, and otherwise falls back
to the most frequent training label. Both are derived from counts, so no per-fold lookup table is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    isnotnull,
    max_by,
    struct,
    when,
)

from tierwise.operators.joins import KeyedTable
from tierwise.operators.lookup import assign_tier
from tierwise.roles import VISIT_ROLES, Roles


def _filter_other_folds(groups: Column) -> Column:
    return F.filter(groups, lambda group: group["fold"] != col("fold"))


def _compute_out_of_fold_mode(group_counts: DataFrame, roles: Roles) -> DataFrame:
    """Return each fold's most frequent out-of-fold label as ``commonest``, breaking ties by the lowest label."""
    label_counts = group_counts.groupBy("fold", roles.label).agg(
        F.sum("n_rows").alias("n_rows")
    )
    all_counts = collect_list(struct("fold", roles.label, "n_rows")).alias("sizes")
    return (
        label_counts.agg(all_counts, collect_set("fold").alias("folds"))
        .select("sizes", explode("folds").alias("fold"))
        .select("fold", explode(_filter_other_folds(col("sizes"))).alias("other"))
        .groupBy("fold", col("other")[roles.label].alias("label"))
        .agg(F.sum("other.n_rows").alias("n_rows"))
        .groupBy("fold")
        .agg(max_by("label", struct("n_rows", -col("label"))).alias("commonest"))
    )


def predict_out_of_fold_groups(
    folds_df: DataFrame, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Return ``n_rows`` and the out-of-fold ``tier`` and ``prediction`` for each (text, fold, label) group.

    Rows are pre-aggregated, so a window partition has at most folds x labels rows, even for a very frequent text.
    """
    group_counts = folds_df.groupBy(roles.text, "fold", roles.label).agg(
        count("*").alias("n_rows")
    )
    text_groups = collect_list(struct("fold", roles.label)).over(
        Window.partitionBy(roles.text)
    )
    known_labels = when(
        isnotnull(roles.text),
        array_distinct(_filter_other_folds(col("same_text"))[roles.label]),
    )
    n_known_labels = array_size("known")
    prediction = when(n_known_labels == 1, get("known", 0)).otherwise(col("commonest"))
    return (
        group_counts.withColumn("same_text", text_groups)
        .withColumn("known", known_labels)
        .join(broadcast(_compute_out_of_fold_mode(group_counts, roles)), "fold", "left")
        .select(
            *group_counts.columns,
            assign_tier(n_known_labels).alias("tier"),
            prediction.alias("prediction")
        )
    )


def with_out_of_fold_prediction(
    folds_df: DataFrame, roles: Roles = VISIT_ROLES
) -> DataFrame:
    """Add ``tier`` and ``prediction`` to every row. ``folds_df`` is read twice, so it should be materialized."""
    # Null texts also get a prediction, so use a struct as a null-safe join key.
    join_key = struct(roles.text, "fold", roles.label)
    predictions = predict_out_of_fold_groups(folds_df, roles).select(
        join_key.alias("_cell"), "tier", "prediction"
    )
    return (
        KeyedTable.build(predictions, ["_cell"])
        .attach(folds_df.withColumn("_cell", join_key), roles.id)
        .drop("_cell")
    )

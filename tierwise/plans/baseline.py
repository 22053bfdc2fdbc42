"""Fold assignment and cross-validation of the lookup baseline, the benchmark for all models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tierwise.models.lookup import LookupBaseline
from tierwise.models.validation import out_of_fold_predictions
from tierwise.operators import baseline, evaluation
from tierwise.operators.folds import N_FOLDS, split_fold
from tierwise.operators.lookup import LOOKUP_TIER
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.session import materialize


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each training visit to one of five shuffled, stratified folds."""
    return InputTables(spark, data_dir).folded.select(ID_COL, LABEL_COL, "fold")


def fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation row counts per fold and acuity."""
    counts_df = materialize(
        InputTables(spark, data_dir)
        .folded.groupBy("fold", LABEL_COL)
        .count()
        .coalesce(1)
    )

    def get_split_counts(fold: int) -> DataFrame:
        train_df, holdout_df = split_fold(counts_df, fold)
        split_counts_df = train_df.select(LABEL_COL, "count", lit(0)).union(
            holdout_df.select(LABEL_COL, lit(0), "count")
        )
        return split_counts_df.toDF(LABEL_COL, "n_train", "n_valid").withColumn(
            "fold", lit(fold)
        )

    all_splits_df = reduce(
        DataFrame.union, map(get_split_counts, range(1, N_FOLDS + 1))
    )
    return all_splits_df.groupBy("fold", LABEL_COL).agg(
        F.sum("n_train").alias("n_train"), F.sum("n_valid").alias("n_valid")
    )


def _predict_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.predict_out_of_fold_groups(
        InputTables(spark, data_dir).folded_texts
    )


def lookup_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training visit with the baseline's out-of-fold prediction and an error flag."""
    predictions_df = baseline.with_out_of_fold_prediction(
        materialize(InputTables(spark, data_dir).folded_texts)
    )
    from_lookup = (col("tier") == LOOKUP_TIER).alias("from_lookup")
    return evaluation.with_error_flag(
        predictions_df.select(
            ID_COL, "fold", TEXT_COL, LABEL_COL, "prediction", from_lookup
        )
    )


def lookup_errors_by_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank complaint texts by the baseline's out-of-fold errors."""
    return evaluation.errors_by_text(
        _predict_out_of_fold(spark, data_dir), weight="n_rows"
    )


def lookup_confusion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baseline's out-of-fold errors by true and predicted acuity."""
    return evaluation.confusion_pairs(
        _predict_out_of_fold(spark, data_dir), weight="n_rows"
    )


def lookup_accuracy_by_acuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's out-of-fold accuracy per true acuity to show where it underperforms."""
    return evaluation.compute_accuracy(
        _predict_out_of_fold(spark, data_dir), LABEL_COL, weight="n_rows"
    )


def lookup_accuracy_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline accuracy per fold and tier, as a benchmark for the specialist and general models."""
    predictions_df = out_of_fold_predictions(
        materialize(InputTables(spark, data_dir).folded_texts), LookupBaseline()
    )
    return evaluation.compute_accuracy(predictions_df, "fold", "tier")

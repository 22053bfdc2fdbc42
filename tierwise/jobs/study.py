"""Run the study end to end, from the input files to the export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.jobs import validation
from tierwise.jobs.predictor import save_predictor
from tierwise.jobs.profile import to_report_section, run_profile, union_sections
from tierwise.jobs.submission import publish_predictions
from tierwise.models.cascade import CascadeClassifier
from tierwise.models.settings import DEFAULT_SETTINGS, ModelSettings
from tierwise.plans.inputs import InputTables
from tierwise.roles import LABEL_COL
from tierwise.session import create_scratch_dir, run_concurrently
from tierwise.sources import files
from tierwise.sources.tables import write_table


def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Profile, cross-validate, analyse errors, fit and save the three tiers, predict, validate and export.

    The side tables are joined once, and the same out-of-fold predictions are used for scoring and
    error analysis. Returns the study's summary metrics as ``section``, ``item`` and ``amount``.
    """
    inputs, output_dir = InputTables(
        spark, input_dir
    ), output_dir or create_scratch_dir(spark, "study")
    template = inputs.submission_template
    folds_df = inputs.stored_training(output_dir, with_folds=True)

    def analyse_errors() -> DataFrame:
        predictions = validation.predict_out_of_fold(folds_df, settings)
        validation.write_error_tables(predictions, output_dir)
        return predictions

    def fit_and_export() -> DataFrame:
        predictor = CascadeClassifier(settings).fit(folds_df.drop("fold"))
        save_predictor(spark, predictor, files.join(output_dir, "predictor"))
        return publish_predictions(
            predictor.transform(inputs.enriched(inputs.visits_test)),
            template,
            output_dir,
        )

    profile_df, oof_predictions, export_df = run_concurrently(
        spark,
        lambda: run_profile(spark, input_dir, output_dir),
        analyse_errors,
        fit_and_export,
    )
    scores = validation.score_and_log(
        oof_predictions, files.join(output_dir, "run_log")
    )
    n_errors = F.sum("n_valid") - F.sum("n_correct")
    cv_metrics = scores.agg(
        F.max("cv_score").alias("score"),
        F.max("cv_std").alias("std"),
        n_errors.alias("errors"),
    )
    summary = union_sections(
        profile_df,
        to_report_section("fold_accuracy", scores, "fold", "accuracy"),
        to_report_section(
            "cross_validation", cv_metrics.unpivot([], None, "item", "amount")
        ),
        to_report_section(
            "exported_tier", export_df.groupBy("tier").count(), "tier", "count"
        ),
        to_report_section(
            "exported_acuity", export_df.groupBy(LABEL_COL).count(), LABEL_COL, "count"
        ),
    )
    return write_table(summary, output_dir, "study_summary")

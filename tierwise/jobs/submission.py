"""Predict the test visits, validate the predictions and export them as CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierwise.models.cascade import CascadeClassifier
from tierwise.models.lookup import LookupBaseline
from tierwise.models.settings import DEFAULT_SETTINGS, ModelSettings
from tierwise.operators import checks, lookup, profile
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL
from tierwise.session import materialize, create_scratch_dir, run_concurrently
from tierwise.sources import files, schemas
from tierwise.sources.csv import read_csv, read_export, write_csv
from tierwise.sources.reports import write_report

log = logging.getLogger(__name__)

EXPORT_DIR = "submission"


def export_predictions(
    predictions: DataFrame, template: DataFrame, output_dir: str
) -> str:
    """Write materialized predictions to ``output_dir/submission`` as CSV with a header, and return that path.

    Nothing is written if a prediction is missing or out of range, or if the columns do not match the
    template. Templates can be stale, so a row count or id mismatch only logs a warning.
    """
    export_df = predictions.select(ID_COL, col("prediction").alias(LABEL_COL))
    template_check, _ = run_concurrently(
        export_df.sparkSession,
        lambda: checks.check_against_template(export_df, template).first(),
        lambda: checks.check_predictions(export_df, LABEL_COL, strict=True),
    )
    if not template_check.columns_match:
        raise checks.CheckFailed(
            f"The export has the columns {export_df.columns}, the template {template.columns}."
        )
    if (
        not template_check.passed
        or template_check.n_only_export
        or template_check.n_only_template
    ):
        message = "The export has %d rows and the template %d; %d and %d of their ids are not in the other."
        log.warning(
            message,
            template_check.n_export,
            template_check.n_template,
            template_check.n_only_export,
            template_check.n_only_template,
        )
    path = files.join(output_dir, EXPORT_DIR)
    write_csv(export_df, path)
    return path


def publish_predictions(
    predictions: DataFrame, template: DataFrame, output_dir: str
) -> DataFrame:
    """Export a cascade's predictions, report row counts by tier and by acuity, and return the exported rows."""
    predictions = materialize(predictions)
    export_predictions(predictions, template, output_dir)
    write_report(
        lookup.with_percentage(lookup.sum_by_tier(predictions, n_rows=lit(1))),
        output_dir,
        "rows_per_tier",
    )
    write_report(
        profile.compute_class_distribution(predictions, "prediction"),
        output_dir,
        "rows_per_acuity",
    )
    return predictions.select(ID_COL, "tier", "lookup_label", "prediction").toDF(
        ID_COL, "tier", "lookup_acuity", LABEL_COL
    )


def run_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict every test visit with the lookup, specialist or general model, and export the acuities.

    A model is trained only if at least one test visit is routed to it.
    """
    inputs = InputTables(spark, input_dir)
    output_dir = output_dir or create_scratch_dir(spark, "submission")
    visits = inputs.with_text(inputs.visits_test)
    template = inputs.submission_template
    cascade = CascadeClassifier(settings, history=inputs.patient_history)
    predictions = cascade.fit_predict(
        inputs.stored_training(output_dir, with_history=False), visits
    )
    return publish_predictions(predictions, template, output_dir)


def export_lookup_baseline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export lookup predictions with a majority-class fallback, and return the export read back from CSV."""
    inputs = InputTables(spark, input_dir)
    baseline = LookupBaseline().fit(inputs.with_text(inputs.training))
    predictions = materialize(
        baseline.transform(inputs.with_text(inputs.visits_test)).select(
            ID_COL, "prediction"
        )
    )
    path = export_predictions(
        predictions,
        inputs.submission_template,
        output_dir or create_scratch_dir(spark, "baseline"),
    )
    return read_export(spark, path, schemas.SUBMISSION_SCHEMA)


def check_export(
    spark: SparkSession, input_dir: str, export_path: str, strict: bool = False
) -> DataFrame:
    """Check that an existing CSV export from any source has valid acuities and matches the template."""
    export_df = read_csv(spark, export_path, schemas.SUBMISSION_SCHEMA)
    template_check = checks.check_against_template(
        export_df, InputTables(spark, input_dir).submission_template, strict
    )
    prediction_check = checks.check_predictions(export_df, LABEL_COL, strict).first()
    violations = {
        name: lit(prediction_check[name]).cast("bigint")
        for name in ("n_unresolved", "n_out_of_range")
    }
    return template_check.withColumns(
        violations | {"passed": col("passed") & prediction_check.passed}
    )

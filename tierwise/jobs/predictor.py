"""Train and save the three-tier predictor, then score later batches without the training data."""

from pyspark.ml import Model
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_xor, col, count, count_if, when, xxhash64

from tierwise.functions.columns import sum_or_zero
from tierwise.jobs.submission import EXPORT_DIR, publish_predictions
from tierwise.models.cascade import CascadeClassifier, CascadeModel
from tierwise.models.settings import DEFAULT_SETTINGS, ModelSettings
from tierwise.operators import evaluation
from tierwise.operators.checks import CheckFailed, check_predictions
from tierwise.operators.lookup import (
    LOOKUP_TIER,
    SPECIALIST_TIER,
    get_label_count_names,
)
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL, VISIT_ROLES
from tierwise.session import (
    map_concurrently,
    materialize_as_parquet,
    create_scratch_dir,
    create_small_dataframe,
)
from tierwise.sources import files, schemas
from tierwise.sources.csv import read_export, write_csv
from tierwise.sources.reports import write_report
from tierwise.sources.tables import write_table
from tierwise.sources.versioned import VersionedFolders


def _predictions_match(
    expected: CascadeModel, actual: CascadeModel, visits: DataFrame
) -> bool:
    """Check that two predictors produce the same output in every tier, comparing checksums to avoid a join.

    Routing is bypassed because it would send almost no training visits to the general model.
    """

    def compute_checksum(model: Model) -> Row:
        return model.transform(visits).agg(count("*"), bit_xor(xxhash64("*"))).first()

    def compute_tier_checksums(cascade: CascadeModel) -> dict[int, Row]:
        tier_models = {LOOKUP_TIER: cascade.router} | cascade.models
        return dict(
            zip(
                tier_models,
                map_concurrently(
                    visits.sparkSession, compute_checksum, tier_models.values()
                ),
                strict=True,
            )
        )

    return compute_tier_checksums(expected) == compute_tier_checksums(actual)


def save_predictor(
    spark: SparkSession,
    model: CascadeModel,
    model_dir: str,
    verify_on: DataFrame | None = None,
) -> None:
    """Save a predictor as a new version in ``model_dir``, so that concurrent readers are unaffected.

    With ``verify_on``, the version is committed only if the reloaded model gives the same predictions on those visits.
    """
    folders = VersionedFolders(spark, model_dir)
    version = max(folders.versions(), default=-1) + 1
    model.save(spark, folders.path(version))
    if verify_on is not None and not _predictions_match(
        model, CascadeModel.load(spark, folders.path(version)), verify_on
    ):
        raise CheckFailed(
            f"The predictor saved in {folders.path(version)} predicts differently from the fitted one."
        )
    folders.finish(version)


def get_latest_predictor_dir(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest committed predictor version in ``model_dir``."""
    folders = VersionedFolders(spark, model_dir)
    if not (versions := folders.versions()):
        raise FileNotFoundError(f"{model_dir} holds no saved predictor.")
    return folders.path(versions[-1])


def load_predictor(spark: SparkSession, model_dir: str) -> CascadeModel:
    """Load the latest committed predictor version from ``model_dir``."""
    return CascadeModel.load(spark, get_latest_predictor_dir(spark, model_dir))


def describe_predictor(spark: SparkSession, model: CascadeModel) -> DataFrame:
    """Return the cohort median of each specialist column, along with the lookup and cohort sizes."""
    roles = model.router.roles
    is_ambiguous = col("tier") == SPECIALIST_TIER
    counts = model.router.entries.agg(
        count_if(col("tier") == LOOKUP_TIER),
        count_if(is_ambiguous),
        sum_or_zero(when(is_ambiguous, col("n_rows"))),
        sum_or_zero(
            when(is_ambiguous, col(get_label_count_names(roles)[roles.critical_label]))
        ),
    ).first()
    medians = (
        model.models[SPECIALIST_TIER].imputer.medians
        if SPECIALIST_TIER in model.models
        else {}
    )
    return create_small_dataframe(
        spark,
        [(name, medians.get(name), *counts) for name in roles.specialist_columns],
        "column_name string, cohort_median double, n_lookup_texts bigint, n_ambiguous_texts bigint, "
        "n_cohort bigint, n_critical bigint",
    )


def train_predictor(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    verify: bool = False,
) -> CascadeModel:
    """Fit all three tiers on the training visits and save them."""
    inputs = InputTables(spark, input_dir)
    # Only verification needs the patient history of every training visit.
    train_df = inputs.stored_training(model_dir, with_history=verify)
    model = CascadeClassifier(
        settings, history=None if verify else inputs.patient_history
    ).fit(train_df)
    save_predictor(spark, model, model_dir, verify_on=train_df if verify else None)
    return model


def fit_predictor(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the lookup, specialist and general models, and verify the save/load round trip.

    Returns the specialist's medians and the sizes of the lookup and of the specialist's cohort.
    """
    model_dir = model_dir or create_scratch_dir(spark, "predictor")
    return describe_predictor(
        spark, train_predictor(spark, input_dir, model_dir, settings, verify=True)
    )


def _load_or_train_predictor(
    spark: SparkSession, input_dir: str, model_dir: str | None
) -> CascadeModel:
    if model_dir is None:
        model_dir = create_scratch_dir(spark, "predictor")
        train_predictor(spark, input_dir, model_dir)
    return load_predictor(spark, model_dir)


def predict_with_saved(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score and export the test visits with the latest saved predictor, without the training data.

    If ``model_dir`` is not given, a predictor is first trained and saved.
    """
    inputs = InputTables(spark, input_dir)
    predictor = _load_or_train_predictor(spark, input_dir, model_dir)
    predictions = predictor.predict(
        inputs.with_text(inputs.visits_test), inputs.patient_history
    )
    return publish_predictions(
        predictions,
        inputs.submission_template,
        output_dir or create_scratch_dir(spark, "predictions"),
    )


def score_delivery(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict newly delivered visits with the saved predictor, and evaluate the export against the true acuities.

    Label and outcome columns are dropped before prediction to prevent leakage. Reports cover overall accuracy,
    accuracy per tier and error counts per (true, predicted) acuity pair. If ``model_dir`` is not given, a
    predictor is first trained on the stored tables and saved.
    """
    inputs = InputTables(spark, input_dir)
    output_dir = output_dir or create_scratch_dir(spark, "delivery-scores")
    predictor = _load_or_train_predictor(spark, input_dir, model_dir)
    for table_name, parsed in {
        "visit_lines": inputs.delivered_visits,
        "complaint_lines": inputs.delivered_complaints,
    }.items():
        write_table(parsed.rejected, files.join(output_dir, "quarantine"), table_name)
    visits = materialize_as_parquet(
        inputs.newly_delivered(*schemas.LABELLED_VISITS_SCHEMA.names)
    )
    unlabelled = visits.drop(LABEL_COL, *VISIT_ROLES.leakage)
    predictions = materialize_as_parquet(
        predictor.predict(unlabelled, inputs.patient_history)
    )
    check_predictions(predictions, strict=True)
    write_csv(
        predictions.select(ID_COL, col("prediction").alias(LABEL_COL)),
        files.join(output_dir, EXPORT_DIR),
    )

    export_df = read_export(
        spark, files.join(output_dir, EXPORT_DIR), schemas.SUBMISSION_SCHEMA
    ).toDF(ID_COL, "prediction")
    scored = (
        predictions.select(ID_COL, "tier", "lookup_label")
        .join(export_df, ID_COL)
        .join(visits.select(ID_COL, LABEL_COL), ID_COL)
    )
    scored = materialize_as_parquet(evaluation.with_error_flag(scored))
    write_report(evaluation.compute_accuracy(scored), output_dir, "accuracy")
    write_report(
        evaluation.compute_accuracy(scored, "tier"), output_dir, "accuracy_per_tier"
    )
    write_report(evaluation.confusion_pairs(scored), output_dir, "confusion_pairs")
    return scored.withColumnsRenamed(
        {"lookup_label": "lookup_acuity", LABEL_COL: "true_acuity"}
    )

"""Streaming jobs that route and score incoming visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import base64, col, left, lit, sha2, unhex

from tierwise.jobs.predictor import get_latest_predictor_dir
from tierwise.models.cascade import CascadeModel, route_visits
from tierwise.models.lookup import RouterModel
from tierwise.operators.checks import check_predictions
from tierwise.operators.enrich import with_text
from tierwise.operators.lookup import LOOKUP_TIER
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, TEXT_COL
from tierwise.session import materialized
from tierwise.sources import files, schemas
from tierwise.sources.versioned import AppendOnlyTable
from tierwise.streaming.lookup import (
    STATIC_LOOKUP,
    get_bucketed_input,
    get_bucketed_lookup,
    fixed_lookup,
)
from tierwise.streaming.runner import StreamSchedule, deduplicate_stream

_ROUTED_SCHEMA = (
    f"{ID_COL} string, recorded_at timestamp_ntz, tier int, lookup_acuity int"
)
_PREDICTION_SCHEMA = f"{ID_COL} string, tier int, lookup_acuity int, prediction int"


def _with_text_digest(df: DataFrame) -> DataFrame:
    """Replace the text with the first 132 bits of its SHA-256 hash, since routing only checks equality."""
    return df.withColumn(TEXT_COL, left(base64(unhex(sha2(TEXT_COL, 256))), lit(22)))


def route_arrivals(
    spark: SparkSession,
    input_dir: str,
    visits_dir: str,
    complaints_dir: str,
    output_dir: str,
    schedule: StreamSchedule = StreamSchedule(),
) -> DataFrame:
    """Join the visit and complaint streams by ID, and route each visit once both sides have arrived.

    The lookup is built from the training tables in ``input_dir``. Either side may arrive first, with unbounded
    delay, so every ID stays in Spark's state store indefinitely. Complaint text is stored there only as a digest.
    """
    lookup_df = _with_text_digest(
        fixed_lookup(InputTables(spark, input_dir), output_dir)
    )
    bucketed_lookup = get_bucketed_lookup(
        spark, output_dir, files.join(output_dir, STATIC_LOOKUP), lambda: lookup_df
    )
    routed_table = AppendOnlyTable(
        spark, files.join(output_dir, "routed_visits"), _ROUTED_SCHEMA
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first, even if already committed: the join state advances only when the batch is consumed.
        with materialized(batch_df) as joined_df:
            router = RouterModel(bucketed_lookup.rows_for(joined_df))
            routed_table.append(
                batch_id,
                router.transform(joined_df).withColumnRenamed(
                    "lookup_label", "lookup_acuity"
                ),
            )

    visits_stream = schedule.arrivals(
        spark, visits_dir, schemas.NEW_VISITS_SCHEMA
    ).select(ID_COL)
    complaints_stream = schedule.arrivals(
        spark, complaints_dir, schemas.COMPLAINTS_SCHEMA
    ).select(ID_COL, TEXT_COL, "recorded_at")
    schedule.run(
        visits_stream.join(
            deduplicate_stream(_with_text_digest(complaints_stream), ID_COL), ID_COL
        ),
        route_batch,
        output_dir,
    )
    return routed_table.read()


def predict_arrivals(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    visits_dir: str,
    output_dir: str,
    schedule: StreamSchedule = StreamSchedule(),
) -> DataFrame:
    """Score incoming visits with a saved predictor, and write each prediction exactly once.

    Complaints, history and the lookup are read from bucketed copies, which pick up any changes in ``input_dir``.
    An unresolved or out-of-range prediction fails the stream before any of its batch is written.
    """
    predictor_dir = get_latest_predictor_dir(spark, model_dir)
    predictor = CascadeModel.load(spark, predictor_dir)
    predictions_table = AppendOnlyTable(
        spark, files.join(output_dir, "predictions"), _PREDICTION_SCHEMA
    )
    bucketed_complaints = get_bucketed_input(
        spark, input_dir, output_dir, "chief_complaints", ID_COL, TEXT_COL
    )
    bucketed_history = get_bucketed_input(
        spark, input_dir, output_dir, "patient_history", "*"
    )
    bucketed_lookup = get_bucketed_lookup(
        spark, output_dir, predictor_dir, lambda: predictor.router.entries
    )

    def get_history_for_model_tiers(routed_df: DataFrame) -> DataFrame:
        return bucketed_history.rows_for(routed_df.filter(col("tier") != LOOKUP_TIER))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            materialized(
                with_text(batch_df, bucketed_complaints.rows_for(batch_df))
            ) as visits_df,
            materialized(
                route_visits(
                    RouterModel(bucketed_lookup.rows_for(visits_df)), visits_df
                )
            ) as routed_df,
            materialized(
                predictor.score_routed(
                    routed_df, get_history_for_model_tiers(routed_df)
                )
            ) as scored_df,
        ):
            check_predictions(scored_df, strict=True)
            predictions_table.append(
                batch_id, scored_df.withColumnRenamed("lookup_label", "lookup_acuity")
            )

    schedule.run(
        schedule.arrivals(spark, visits_dir, schemas.NEW_VISITS_SCHEMA),
        score_batch,
        output_dir,
    )
    return predictions_table.read()

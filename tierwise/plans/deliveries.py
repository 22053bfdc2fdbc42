"""Queries for profiling incoming CSV deliveries before they are merged."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import lookup
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL
from tierwise.sources import csv, schemas


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in the delivered visit CSVs from its values."""
    records_df = csv.split_delivery_fields(
        InputTables(spark, data_dir).visit_csv_lines, ID_COL
    )
    return csv.infer_types(records_df, schemas.LABELLED_VISITS_SCHEMA.names)


def delivery_lookup_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lookup on newly delivered visits, counting rows and correct predictions per tier."""
    inputs = InputTables(spark, data_dir)
    return lookup.compute_tier_agreement(
        inputs.newly_delivered(ID_COL, LABEL_COL), inputs.lookup
    )

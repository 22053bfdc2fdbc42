"""Build a data profiling report for the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierwise.operators import lookup, profile
from tierwise.plans.inputs import InputTables
from tierwise.plans.profile import PROFILED_TABLES
from tierwise.roles import LABEL_COL
from tierwise.session import create_scratch_dir, run_concurrently
from tierwise.sources.reports import write_report
from tierwise.sources.tables import write_table


def to_report_section(
    title: str,
    metrics_df: DataFrame,
    item_col: str = "item",
    amount_col: str = "amount",
) -> DataFrame:
    """Convert two columns of ``metrics_df`` to the report schema: ``section``, ``item`` and ``amount``."""
    columns = lit(title), col(item_col).cast("string"), col(amount_col).cast("double")
    return metrics_df.select(*columns).toDF("section", "item", "amount")


def union_sections(*sections: DataFrame) -> DataFrame:
    """Union the sections into a single report."""
    return reduce(DataFrame.union, sections)


def compute_profile_metrics(inputs: InputTables) -> DataFrame:
    """Compute table sizes, class distribution, missing value rates and the label ambiguity of complaint texts."""
    shapes = profile.get_table_shapes(
        {name: getattr(inputs, name) for name in PROFILED_TABLES}
    )
    text_counts = lookup.summarize_ambiguity(inputs.lookup).select(
        "n_texts", "n_unambiguous", "n_ambiguous"
    )
    return union_sections(
        to_report_section("rows", shapes, "table_name", "n_rows"),
        to_report_section("columns", shapes, "table_name", "n_columns"),
        to_report_section(
            "acuity",
            profile.compute_class_distribution(inputs.visits_train, LABEL_COL),
            LABEL_COL,
            "n_rows",
        ),
        to_report_section(
            "missing",
            profile.get_top_missing_columns(inputs.visits_train),
            "column_name",
            "missing_rate",
        ),
        to_report_section(
            "texts",
            text_counts.toDF("distinct", "unambiguous", "ambiguous").unpivot(
                [], None, "item", "amount"
            ),
        ),
    )


def run_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the input tables, and report a preview of the visits and example complaints for each acuity."""
    inputs, output_dir = InputTables(
        spark, input_dir
    ), output_dir or create_scratch_dir(spark, "profile")
    metrics_df = compute_profile_metrics(inputs)
    profile_df, *_ = run_concurrently(
        spark,
        lambda: write_table(metrics_df, output_dir, "profile"),
        lambda: write_report(
            profile.preview(inputs.visits_train), output_dir, "first_visits"
        ),
        lambda: write_report(
            profile.get_class_examples(inputs.with_text(inputs.training)),
            output_dir,
            "example_complaints",
        ),
    )
    return profile_df

from collections import Counter

from pyspark.sql.functions import col, concat, floor, lit, sqrt, when

from tests.comparison import collect_sorted_rows, run_sql
from tierwise import specs
from tierwise.operators import sketches
from tierwise.plans import features, profile, text


def run_exact_query(statement: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(specs.with_shared_views(statement), data_dir).to_pylist()
    ]


def assert_frequent_terms(result_rows, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    estimates = {row.term: row.approx_occurrences for row in result_rows}
    assert {row.total_occurrences for row in result_rows} == {total}
    assert {
        term for term, count in exact_counts.items() if count >= 0.0005 * total
    } <= set(estimates)
    for term, estimate in estimates.items():
        assert exact_counts[term] >= 0.0004 * total
        assert abs(estimate - exact_counts[term]) <= 0.0001 * total


def test_frequent_complaint_terms(spark, odd_dir):
    exact_counts = run_exact_query(
        "SELECT term, sum(term_count)::BIGINT FROM visit_terms WHERE split = 'train' GROUP BY 1",
        odd_dir,
    )
    assert_frequent_terms(
        text.approx_frequent_terms(spark, odd_dir).collect(), dict(exact_counts)
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows, row_id = 600_000, col("id")
    common_term = concat(lit("c"), floor(sqrt(row_id % 150_000)))
    words_df = spark.range(n_rows, numPartitions=3).select(
        when(row_id % 4 == 0, common_term)
        .otherwise(concat(lit("r"), row_id))
        .alias("text")
    )
    exact_counts = Counter(
        f"c{int((n % 150_000) ** 0.5)}" if n % 4 == 0 else f"r{n}"
        for n in range(n_rows)
    )
    assert_frequent_terms(
        sketches.approximate_frequent_terms(words_df, "text").collect(), exact_counts
    )


def test_frequent_terms_are_empty_when_texts_have_no_terms(table):
    assert sketches.approximate_frequent_terms(
        table("text string", [("",), ("?",)]), "text"
    ).isEmpty()


def test_distinct_complaints_per_site_and_overall(spark, odd_dir):
    exact_counts = run_exact_query(
        """SELECT grouping(site_id) = 1, site_id, count(chief_complaint_raw), count(DISTINCT chief_complaint_raw)
           FROM train_texts GROUP BY ROLLUP (site_id)""",
        odd_dir,
    )
    estimates = {
        row[:2]: row[2:]
        for row in profile.approx_distinct_complaints(spark, odd_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for is_total, site, n_rows, n_distinct in exact_counts:
        assert estimates[is_total, site][0] == n_rows
        assert abs(estimates[is_total, site][1] - n_distinct) <= max(
            3, 0.05 * n_distinct
        )


def test_distinct_count_includes_empty_string_and_ignores_null(table):
    df = table("site string, text string", [("a", ""), ("b", None)])
    estimates = sketches.approximate_distinct_texts(df, "text", "site")
    assert collect_sorted_rows(estimates) == [
        (False, "a", 1, 1),
        (False, "b", 0, 0),
        (True, None, 1, 1),
    ]


def test_approximate_vital_medians(spark, odd_dir):
    statement = "SELECT column_name, list(v) FROM numbers WHERE split = 'train' AND is_vital AND v NOT NULL GROUP BY 1"
    values = dict(run_exact_query(statement, odd_dir))
    estimates = features.approx_vital_medians(spark, odd_dir).collect()
    assert len(estimates) == len(values) == 12
    for name, n_values, estimate in estimates:
        assert n_values == len(values[name])
        assert sum(value < estimate for value in values[name]) <= 0.501 * n_values + 1
        assert sum(value > estimate for value in values[name]) <= 0.501 * n_values + 1

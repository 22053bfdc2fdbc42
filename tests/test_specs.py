"""Every query and job with a reference SQL statement returns the same rows as that statement."""

from functools import partial
from importlib.resources import files

import pytest

from tests.comparison import assert_same_rows, run_sql
from tierwise import specs
from tierwise.jobs import (
    dashboard,
    deliveries,
    features,
    ingest,
    predictor,
    profile,
    submission,
    validation,
)
from tierwise.models.settings import DEFAULT_SETTINGS

# A fitted predictor's summary does not depend on its trees, so a few boosting rounds are enough.
FAST_TRAINING_SETTINGS = DEFAULT_SETTINGS.with_general(max_rounds=10).with_specialist(
    max_rounds=20
)
JOBS = {
    "accepted_complaints": ingest.ingest_complaints,
    "accepted_log_records": ingest.ingest_run_log,
    "accepted_visits": ingest.ingest_visits,
    "baseline_export": submission.export_lookup_baseline,
    "baseline_fold_scores": validation.cross_validate_lookup,
    "dashboard_runs": dashboard.build_dashboard,
    "dataset_profile": profile.run_profile,
    "logged_records": ingest.write_run_log,
    "merged_complaints": deliveries.upsert_complaints,
    "merged_visits": deliveries.upsert_training_visits,
    "new_visit_features": features.apply_features,
    "predictor_state": partial(
        predictor.fit_predictor, settings=FAST_TRAINING_SETTINGS
    ),
    "rerouted_complaints": deliveries.refresh_lookup,
    "training_features": features.fit_features,
}
SLOW_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def list_statements(package: str) -> list[str]:
    names = (
        path.name.removesuffix(".sql") for path in (files(package) / "sql").iterdir()
    )
    return sorted(set(names) - {"shared_views"})


def assert_matches_spec(result_df, statement: str, data_dir: str, capsys) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(statement, data_dir))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", list_statements("tierwise.jobs"))
def test_job_matches_sql_spec(spark, odd_dir, capsys, name):
    assert_matches_spec(
        JOBS[name](spark, odd_dir), specs.load("tierwise.jobs", name), odd_dir, capsys
    )

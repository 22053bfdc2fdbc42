import pytest

from tests.comparison import collect_sorted_rows
from tierwise.models.lookup import LookupBaseline, Router
from tierwise.operators import baseline, enrich, evaluation, lookup
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL, Roles

LABELLED_SCHEMA = f"{ID_COL} string, {TEXT_COL} string, {LABEL_COL} int"


@pytest.fixture(scope="module")
def training(table):
    pairs = [
        ("x", 3),
        ("x", 3),
        ("x", 9),
        ("y", 1),
        ("y", 2),
        (None, 4),
        (None, 4),
        ("", 5),
        ("z", None),
    ]
    return table(LABELLED_SCHEMA, [(str(n), *pair) for n, pair in enumerate(pairs)])


def texts(table, *values):
    return table(
        f"{ID_COL} string, {TEXT_COL} string",
        [(str(n), text) for n, text in enumerate(values)],
    )


def test_routes_by_exact_text_match(table, training):
    routed_df = (
        Router().fit(training).transform(texts(table, "x", "y", "X", None, "", "z"))
    )
    assert collect_sorted_rows(
        routed_df, TEXT_COL, "tier", "lookup_label", "n_seen"
    ) == [
        (None, 3, None, 0),
        ("", 1, 5, 1),
        ("X", 3, None, 0),
        ("x", 1, 3, 2),
        ("y", 2, None, 2),
        ("z", 3, None, 0),
    ]


def test_baseline_falls_back_to_majority_class_with_lowest_label_on_ties(
    table, training
):
    predictions = LookupBaseline().fit(training).transform(texts(table, "", "y", None))
    assert collect_sorted_rows(predictions, ID_COL, "prediction") == [
        ("0", 5),
        ("1", 3),
        ("2", 3),
    ]


def test_coverage_includes_empty_tiers(table, training):
    lookup_df = lookup.build_lookup(training)
    coverage = lookup.compute_tier_coverage(
        texts(table, "x", "x", "x", None), lookup_df
    )
    assert collect_sorted_rows(coverage) == [
        (1, 3, 1, 75.0),
        (2, 0, 0, 0.0),
        (3, 1, 0, 25.0),
    ]
    assert collect_sorted_rows(
        lookup.compute_tier_coverage(texts(table), lookup_df)
    ) == [(tier, 0, 0, None) for tier in (1, 2, 3)]


def test_lookup_table_matches_declared_schema(table, training):
    assert (
        lookup.build_lookup(training).dtypes
        == table(lookup.get_entry_schema(), []).dtypes
    )


def test_router_supports_custom_column_roles(table):
    roles = Roles(id="ticket", text="subject", label="urgency", labels=(-1, 0, 10))
    tickets = table(
        "ticket bigint, subject string, urgency int",
        [(1, "a", -1), (2, "b", 0), (3, "b", 10)],
    )
    routed_df = Router(roles).fit(tickets).transform(tickets)
    assert collect_sorted_rows(routed_df, "ticket", "tier", "lookup_label") == [
        (1, 1, -1),
        (2, 2, None),
        (3, 2, None),
    ]


def test_out_of_fold_prediction_does_not_leak_labels_from_same_fold(table):
    rows = [
        ("a", "only here", 5, 1),
        ("b", "only here", 5, 1),
        ("c", "shared", 2, 1),
        ("d", "shared", 4, 2),
    ]
    predictions = baseline.with_out_of_fold_prediction(
        table(f"{LABELLED_SCHEMA}, fold int", rows)
    )
    assert collect_sorted_rows(predictions, ID_COL, "tier", "prediction") == [
        ("a", 3, 4),
        ("b", 3, 4),
        ("c", 1, 4),
        ("d", 1, 2),
    ]


def test_fold_scores_count_null_prediction_as_incorrect(table):
    rows = [(1, 2, 2)] * 4 + [(1, 2, None), (2, 3, 3)]
    scores = collect_sorted_rows(
        evaluation.fold_scores(
            table(f"fold int, {LABEL_COL} int, prediction int", rows)
        )
    )
    assert scores == [
        pytest.approx((1, 1, 5, 4, 0.8, 0.9, 0.1)),
        pytest.approx((2, 5, 1, 1, 1.0, 0.9, 0.1)),
    ]


def test_side_table_joins_do_not_drop_or_duplicate_visits(table):
    visits = table(f"{ID_COL} string, spo2 double", [("a", 97.0), ("b", None)])
    complaints = table(
        f"{ID_COL} string, {TEXT_COL} string, entry_channel string",
        [("a", None, "desk")] * 3 + [("c", "", "")],
    )
    history = table(f"{ID_COL} string, hx_asthma int", [("b", 1), ("b", 1)])
    enriched_df = enrich.enrich(visits, complaints, history, mark_matches=True)
    assert enriched_df.columns == [
        ID_COL,
        "spo2",
        TEXT_COL,
        "has_complaint",
        "hx_asthma",
        "has_history",
    ]
    assert collect_sorted_rows(enriched_df) == [
        ("a", 97.0, None, True, None, False),
        ("b", None, None, False, 1, True),
    ]


def test_rejects_side_table_with_conflicting_column_name(table):
    visits = table(f"{ID_COL} string, spo2 double", [])
    with pytest.raises(ValueError, match="spo2"):
        enrich.enrich(visits, None, visits)

import pytest

from tierwise.operators import checks
from tierwise.roles import ID_COL, LABEL_COL

SCHEMA = f"{ID_COL} string, {LABEL_COL} int"


def make_labelled_df(table, *labels):
    return table(SCHEMA, [(str(i), label) for i, label in enumerate(labels)])


def test_label_check_reports_invalid_labels_and_raises_only_in_strict_mode(table):
    visits_df = make_labelled_df(table, 0, 1, 5, 9, None)
    assert checks.check_label_range(visits_df).first() == (5, 1, 1, 1, 0, 9, False)
    with pytest.raises(checks.CheckFailed, match="min_label=0, max_label=9"):
        checks.check_label_range(visits_df, strict=True)


def test_label_check_passes_on_empty_table(table):
    assert checks.check_label_range(make_labelled_df(table), strict=True).first() == (
        0,
        0,
        0,
        0,
        None,
        None,
        True,
    )


def test_predictions_must_be_non_null_and_in_range(table):
    predictions_df = make_labelled_df(table, 1, 5, 6, None)
    assert checks.check_predictions(predictions_df, LABEL_COL).first() == (
        4,
        1,
        1,
        2,
        False,
    )
    assert (
        checks.check_predictions(make_labelled_df(table, 3), LABEL_COL, strict=True)
        .first()
        .passed
    )
    with pytest.raises(checks.CheckFailed, match="n_unresolved=1"):
        checks.check_predictions(predictions_df, LABEL_COL, strict=True)


def test_template_check_allows_mismatched_ids(table):
    template_df = table(SCHEMA, [("0", 3), ("stale", 3)])
    report_df = checks.check_against_template(
        make_labelled_df(table, 1, 2), template_df, strict=True
    )
    assert report_df.first() == (True, 2, 2, 1, 1, True)


def test_template_check_fails_on_column_or_row_count_mismatch(table):
    template_df = make_labelled_df(table, 3, 3)
    for export_df in (
        template_df.select(LABEL_COL, ID_COL),
        template_df.toDF("id", LABEL_COL),
        make_labelled_df(table, 3),
    ):
        with pytest.raises(checks.CheckFailed):
            checks.check_against_template(export_df, template_df, strict=True)

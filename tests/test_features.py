import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_sorted_rows
from tests.samples import NAN
from tierwise.models.encoder import FrequencyEncoder
from tierwise.models.features import FEATURES_COL, FeatureBuilder, FeatureModel
from tierwise.models.imputer import MedianImputer
from tierwise.models.tfidf import TFIDF_COL, TfidfVectorizer
from tierwise.operators.folds import split_fold
from tierwise.operators.terms import TextSettings
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL

VISIT_SCHEMA = (
    f"{ID_COL} string, {LABEL_COL} int, {TEXT_COL} string, spo2 double, respiratory_rate int, pain_score int, "
    "`arrival.mode` string, hx_a int, hx_b int, site_id string, disposition string, ed_los_hours double"
)


@pytest.fixture(scope="module")
def training(table):
    rows = [
        ("1", 1, "Chest pain, chest tight", 90.0, 10, 8, "car", 1, 1),
        ("2", 2, "chest pain", 94.0, 20, None, "car", 1, None),
        ("3", 3, "a head pain", NAN, 30, 0, "foot", None, None),
        ("4", 4, None, None, 40, 2, None, 0, 0),
    ]
    return table(VISIT_SCHEMA, [(*row, "north", "home", 2.5) for row in rows])


@pytest.fixture(scope="module")
def model(training):
    return FeatureBuilder().fit(training)


def get_model_state(model: FeatureModel) -> tuple:
    frequencies = collect_sorted_rows(
        model.encoder.shares, "column_name", "category_value", "share"
    )
    return model.feature_names, model.imputer.medians, model.weighter.terms, frequencies


def test_imputer_fills_null_and_nan_with_training_medians(table):
    schema = "a double, b double"
    imputer = MedianImputer(["a", "b", "absent"]).fit(
        table(schema, [(a, None) for a in (1.0, 2.0, 3.0, 4.0, NAN)])
    )
    test_df = table(schema, [(NAN, NAN), (None, 1.0), (999.0, None)]).withColumn(
        "n_filled", imputer.n_filled()
    )
    assert collect_sorted_rows(imputer.transform(test_df)) == [
        (2.5, None, 1),
        (2.5, 1.0, 1),
        (999.0, None, 0),
    ]


def test_encoder_uses_training_frequencies_and_zero_for_unseen_or_null(table):
    schema = f"{ID_COL} int, kind string"
    encoder = FrequencyEncoder(["kind"]).fit(
        table(schema, enumerate(["a", "a", "", None]))
    )
    encoded_df = encoder.transform(
        table(schema, enumerate(["a", "", "A", None]))
    ).withColumn("n", encoder.n_unseen())
    assert collect_sorted_rows(encoded_df, ID_COL, "kind_enc", "n") == [
        (0, 2 / 3, 0),
        (1, 1 / 3, 0),
        (2, 0, 1),
        (3, 0, 0),
    ]


def test_tfidf_weights_match_expected_values(model, training):
    assert [entry.term for entry in model.weighter.terms] == [
        "chest",
        "chest pain",
        "pain",
    ]
    assert [entry.idf for entry in model.weighter.terms] == pytest.approx(
        [1.510826, 1.510826, 1.223144]
    )
    weights = [
        row[TFIDF_COL].toArray()
        for row in model.transform(training).orderBy(ID_COL).collect()
    ]
    expected = [
        [0.796198, 0.470247, 0.380706],
        [0.613667, 0.613667, 0.496816],
        [0, 0, 1],
        [0, 0, 0],
    ]
    np.testing.assert_allclose(weights, expected, atol=1e-6)


def test_last_term_of_long_text_is_weighted_and_filterable(table, model):
    long_text_df = table(
        f"{ID_COL} string, {TEXT_COL} string", [("long", "filler " * 100_000 + "chest")]
    ).repartition(1)
    entries_df = model.weighter.entries(long_text_df, [ID_COL]).filter(
        col("weight") > 0
    )
    assert collect_sorted_rows(entries_df) == [("long", "chest", 0, 1.0)]


def test_truncating_vocabulary_matches_fitting_with_fewer_terms(model, training):
    smaller_model = TfidfVectorizer(
        TEXT_COL, TextSettings(max_terms=1, texts_repeat=False)
    ).fit(training)
    assert (
        model.with_max_terms(1).weighter.terms
        == smaller_model.terms
        == [("chest", 3, pytest.approx(1.510826))]
    )


def test_features_are_derived_from_available_columns(model):
    assert model.feature_names == [
        *("spo2", "respiratory_rate", "pain_score", "hx_a", "hx_b"),
        *(
            "resp_x_spo2",
            "total_comorbidities",
            "arrival.mode_enc",
            "tfidf_0",
            "tfidf_1",
            "tfidf_2",
        ),
    ]


def test_feature_vector_has_name_metadata_and_distinguishes_missing_from_zero(
    model, training
):
    assembled_df = model.assemble(model.transform(training.filter(col(ID_COL) == "3")))
    attrs = assembled_df.schema[FEATURES_COL].metadata["ml_attr"]["attrs"]["numeric"]
    assert [attr["name"].strip("`") for attr in attrs] == model.feature_names
    assert dict(
        collect_sorted_rows(
            model.entries(assembled_df), "feature_name", "feature_value"
        )
    ) == {
        "spo2": 92,
        "respiratory_rate": 30,
        "hx_a": None,
        "hx_b": None,
        "resp_x_spo2": 92 * 30,
        "arrival.mode_enc": 1 / 3,
        "tfidf_2": 1,
    }


def test_feature_schema_is_fixed_at_fit_time(table, model):
    row = model.transform(
        table(f"{ID_COL} string, spo2 double, novel string", [("n", 50.0, "x")])
    ).first()
    assert list(row.asDict()) == [ID_COL, TEXT_COL, *model.scalar_names, TFIDF_COL]
    assert (
        row.resp_x_spo2,
        row.pain_score,
        row.total_comorbidities,
        row["arrival.mode_enc"],
    ) == (1250, None, 0, 0)


def test_builds_features_from_numeric_only_table(table):
    numeric_df = table(f"{ID_COL} string, age_years int", [("a", 40), ("b", 0)])
    model = FeatureBuilder().fit(numeric_df)
    assert collect_sorted_rows(
        model.entries(model.assemble(model.transform(numeric_df)))
    ) == [("a", "age_years", 40.0)]


def test_feature_model_save_load_round_trip(spark, model, training, tmp_path):
    model.save(spark, str(tmp_path))
    loaded_model = FeatureModel.load(spark, str(tmp_path))
    assert loaded_model.roles == model.roles
    assert (
        loaded_model.transform(training).orderBy(ID_COL).collect()
        == model.transform(training).orderBy(ID_COL).collect()
    )


def test_fitting_all_folds_at_once_does_not_leak_held_out_rows(spark, odd_dir):
    folds_df = InputTables(spark, odd_dir).stored_training(with_folds=True)
    models_by_fold = FeatureBuilder().fit_outside_folds(folds_df)
    for fold in (1, 4):
        train_df, _ = split_fold(folds_df, fold)
        assert get_model_state(models_by_fold[fold]) == get_model_state(
            FeatureBuilder().fit(train_df)
        )

"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL, VITALS

# Visit columns other than vitals: clinical scores, counts, and categorical columns.
SCORE_COLUMNS = (
    "news2_score",
    "gcs_total",
    "pain_score",
    "arrival_hour",
    "num_comorbidities",
    "num_prior_ed_visits_12m",
)
COUNT_COLUMNS = (
    "age_years",
    "arrival_month",
    "num_medications",
    "num_admissions_12m",
    "num_allergies",
    "symptom_hours",
)
CATEGORY_COLUMNS = (
    "arrival_mode",
    "sex",
    "age_band",
    "spoken_language",
    "payer",
    "referral_source",
    "arrival_weekday",
    "work_shift",
    "pain_site",
    "alertness",
    "home_district",
)

# Medical history flags: 1 for present, 0 for absent.
FLAG_COLUMNS = (
    "hx_high_pressure",
    "hx_diabetes",
    "hx_asthma",
    "hx_lung_disease",
    "hx_weak_heart",
    "hx_uneven_rhythm",
    "hx_heart_attack",
    "hx_stroke",
    "hx_kidney_disease",
    "hx_liver_disease",
    "hx_cancer",
    "hx_memory_loss",
    "hx_seizures",
    "hx_low_mood",
    "hx_anxiety",
    "hx_alcohol_use",
    "hx_smoking",
    "hx_overweight",
    "hx_thyroid",
    "hx_anaemia",
    "hx_clots",
    "hx_arthritis",
    "hx_transplant",
    "hx_eye_disease",
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


NEW_VISITS_SCHEMA = StructType(
    _fields(StringType(), ID_COL, "site_id", "triage_nurse_id")
    + _fields(DoubleType(), *VITALS)
    + _fields(IntegerType(), *SCORE_COLUMNS, *COUNT_COLUMNS)
    + _fields(StringType(), *CATEGORY_COLUMNS)
)
LABELLED_VISITS_SCHEMA = StructType(
    NEW_VISITS_SCHEMA.fields
    + _fields(DoubleType(), "ed_los_hours")
    + _fields(StringType(), "disposition")
    + _fields(IntegerType(), LABEL_COL)
)
COMPLAINTS_SCHEMA = StructType(
    _fields(StringType(), ID_COL, TEXT_COL, "entry_channel")
    + _fields(TimestampNTZType(), "recorded_at")
)
HISTORY_SCHEMA = StructType(
    _fields(StringType(), ID_COL) + _fields(IntegerType(), *FLAG_COLUMNS)
)
SUBMISSION_SCHEMA = StructType(
    _fields(StringType(), ID_COL) + _fields(IntegerType(), LABEL_COL)
)
EXPERIMENT_RUNS_SCHEMA = StructType(
    _fields(LongType(), "run_id", "experiment_id")
    + _fields(TimestampNTZType(), "logged_at")
    + _fields(DoubleType(), "cv_score", "cv_std")
    + _fields(ArrayType(DoubleType()), "fold_scores")
    + _fields(StringType(), "run_type", "run_status")
)
DOCUMENTS_SCHEMA = StructType(
    _fields(LongType(), "doc_id") + _fields(StringType(), "text")
)

# Raw text, one row per line. Later lines have a higher line_id.
LINES_SCHEMA = StructType(
    _fields(LongType(), "line_id") + _fields(StringType(), "file_name", "line_text")
)
REJECTED_LINES_SCHEMA = StructType(
    LINES_SCHEMA.fields + _fields(StringType(), "reason")
)

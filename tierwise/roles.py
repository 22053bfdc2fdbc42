"""Column names for emergency visits, and the role of each column in prediction."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

ID_COL = "patient_id"
LABEL_COL = "triage_acuity"
TEXT_COL = "chief_complaint_raw"

# Acuity levels, from most to least critical.
ACUITIES = (1, 2, 3, 4, 5)

# Measurements taken on arrival. Missing values are imputed with the training median.
VITALS = (
    "systolic_bp",
    "diastolic_bp",
    "mean_arterial_pressure",
    "pulse_pressure",
    "respiratory_rate",
    "temperature_c",
    "shock_index",
    "heart_rate",
    "spo2",
    "weight_kg",
    "height_cm",
    "bmi",
)

# Features for the specialist model, which is used when the complaint text is ambiguous.
SPECIALIST_COLUMNS = (
    "news2_score",
    "gcs_total",
    "pain_score",
    "heart_rate",
    "systolic_bp",
    "diastolic_bp",
    "respiratory_rate",
    "spo2",
    "temperature_c",
    "shock_index",
    "arrival_hour",
    "num_comorbidities",
    "num_prior_ed_visits_12m",
)

# Clinical interaction features, as (name, first factor, second factor).
INTERACTION_FEATURES = (
    ("resp_x_spo2", "respiratory_rate", "spo2"),
    ("hr_x_sbp", "heart_rate", "systolic_bp"),
    ("gcs_x_news2", "gcs_total", "news2_score"),
    ("pain_x_news2", "pain_score", "news2_score"),
    ("ed_visits_x_comorbid", "num_prior_ed_visits_12m", "num_comorbidities"),
)

FEATURE_ROLES = ("text", "vital", "flag", "category", "numeric")


@dataclass(frozen=True)
class Roles:
    """Column role configuration. The defaults describe visits; override them for any similar table."""

    id: str = ID_COL
    label: str = LABEL_COL
    text: str = TEXT_COL
    labels: tuple[int, ...] = ACUITIES
    # Outcomes are known only after triage, so they would leak the label.
    leakage: tuple[str, ...] = ("ed_los_hours", "disposition")
    # Nurse and site ids do not generalize to new staff and hospitals.
    dropped: tuple[str, ...] = ("triage_nurse_id", "site_id")
    vitals: tuple[str, ...] = VITALS
    products: tuple[tuple[str, str, str], ...] = INTERACTION_FEATURES
    flag_prefix: str = "hx_"
    flag_total: str = "total_comorbidities"
    specialist_columns: tuple[str, ...] = SPECIALIST_COLUMNS
    # The specialist model predicts only these two labels.
    critical_label: int = 1
    noncritical_label: int = 2

    def role_of(self, field: StructField) -> str:
        """Resolve a column's role by its name, falling back to its prefix and then its data type."""
        columns_by_role = {
            "id": (self.id,),
            "label": (self.label,),
            "leakage": self.leakage,
            "dropped": self.dropped,
            "text": (self.text,),
            "vital": self.vitals,
        }
        for role, names in columns_by_role.items():
            if field.name in names:
                return role
        if field.name.startswith(self.flag_prefix):
            return "flag"
        if isinstance(field.dataType, StringType):
            return "category"
        return (
            "numeric"
            if isinstance(field.dataType, (NumericType, BooleanType))
            else "unused"
        )

    def columns(self, schema: StructType, *roles: str) -> list[str]:
        """Return the names of the columns that have one of ``roles``, in schema order."""
        return [field.name for field in schema if self.role_of(field) in roles]

    def carried(self, columns: list[str]) -> list[str]:
        """Return the id, label and text columns present in ``columns``. These pass through to predictions."""
        return [name for name in (self.id, self.label, self.text) if name in columns]

    @classmethod
    def from_dict(cls, data: dict) -> "Roles":
        """Deserialize roles from ``dataclasses.asdict`` output after a JSON round trip."""

        def lists_to_tuples(value):
            return (
                tuple(map(lists_to_tuples, value)) if isinstance(value, list) else value
            )

        return cls(**{key: lists_to_tuples(value) for key, value in data.items()})


VISIT_ROLES = Roles()

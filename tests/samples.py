"""Edge-case rows for the input tables. All visits, texts and malformed lines are synthetic test data."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL
from tierwise.sources.schemas import LABELLED_VISITS_SCHEMA

NAN = float("nan")
# This local time does not exist in the test session's time zone because it falls in a DST gap.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)

_EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "a",
    "NA",
    "Sore Ear",
    "sore ear",
    "sore ear ",
    "café burn",
    "café burn",
    "antiGLAUCOMA drops",
    'said "ow", twice\nthen \\ fainted',
    "頭が痛い 🤕 頭が痛い",
    "ache " * 5_000 + "lastword",
]


def make_visit_line(**fields: object) -> str:
    """Build a raw CSV line for a visit, leaving unspecified fields empty."""
    return ",".join(str(fields.get(name, "")) for name in LABELLED_VISITS_SCHEMA.names)


def _make_line_rows(lines: list[str | None]) -> list[dict]:
    return [
        {"line_id": 10**9 + i, "file_name": "odd.csv", "line_text": line}
        for i, line in enumerate(lines)
    ]


def _make_run_rows(*scores: tuple) -> list[dict]:
    common_fields = {
        "logged_at": DST_GAP_TIME,
        "run_type": "cv_run",
        "run_status": "pending_keep_or_revert",
    }
    columns = ("experiment_id", "cv_score", "cv_std", "fold_scores")
    return [
        common_fields | dict(zip(columns, row)) | {"run_id": 10**9 + i}
        for i, row in enumerate(scores)
    ]


EDGE_CASE_ROWS = {
    "visits_train": [
        *(
            {ID_COL: f"odd-a{n}", LABEL_COL: 1, "bmi": NAN, "sex": ""}
            for n in range(len(_EDGE_CASE_TEXTS))
        ),
        *(
            {
                ID_COL: f"odd-b{n}",
                LABEL_COL: 1 + n % 2 * 3,
                "pain_score": -1,
                "spo2": -0.0,
            }
            for n in range(len(_EDGE_CASE_TEXTS))
        ),
        {
            ID_COL: "in both",
            LABEL_COL: 2,
            "gcs_total": 2**31 - 1,
            "news2_score": 2**31 - 1,
        },
        {ID_COL: "no label"},
        {ID_COL: "label 0", LABEL_COL: 0},
        {ID_COL: "ünï", LABEL_COL: 5, "home_district": "it's ${here}"},
    ],
    "visits_test": [
        *(
            {ID_COL: f"odd-c{n}", "arrival_mode": "by balloon", "heart_rate": NAN}
            for n in range(len(_EDGE_CASE_TEXTS))
        ),
        *(
            {ID_COL: visit_id}
            for visit_id in ("in both", "NA", " padded ", 'a,"b"', "#1")
        ),
    ],
    "chief_complaints": [
        *(
            {ID_COL: f"odd-{group}{n}", TEXT_COL: text}
            for group in "abc"
            for n, text in enumerate(_EDGE_CASE_TEXTS)
        ),
        *[
            {
                ID_COL: "in both",
                TEXT_COL: "sent over and over",
                "recorded_at": DST_GAP_TIME,
            }
        ]
        * 700,
        {ID_COL: "label 0", TEXT_COL: "Sore Ear"},
        {ID_COL: "no visit", TEXT_COL: "sore ear"},
    ],
    "patient_history": [
        *[{ID_COL: "in both", "hx_asthma": 1}] * 600,
        {ID_COL: "odd-a0"},
        {ID_COL: "no visit", "hx_clots": 1},
    ],
    "submission_template": [{ID_COL: "no visit"}],
    "visit_csv_lines": _make_line_rows(
        [
            None,
            "   ",
            make_visit_line(
                patient_id="no visit", triage_acuity=3, bmi="+.5e1", age_years="-0"
            ),
            make_visit_line(
                patient_id="odd-b1", triage_acuity=1, spo2='"97"', sex='"NA"'
            ),
            make_visit_line(patient_id="odd-b1", triage_acuity=9),
            make_visit_line(patient_id="label 0", triage_acuity=2),
            make_visit_line(patient_id="padded number", triage_acuity=2, spo2=" 97"),
            make_visit_line(patient_id="suffix", triage_acuity=2, spo2="1d"),
            make_visit_line(patient_id="too large", triage_acuity=2, age_years=2**31),
            make_visit_line(patient_id="stray quote", triage_acuity=2, sex='a"b'),
            make_visit_line(patient_id="None", triage_acuity=2),
        ]
    ),
    "complaint_csv_lines": _make_line_rows(
        [
            "odd-a5,null,desk,2025-03-09T02:30:00",
            'odd-a0,"",,2025-02-30T10:00:00',
            'new-1,"back\\slash, ""quoted""",desk,2025-03-09 14:05:00',
            'new-2,"closed"late,desk,',
            'new-3,"never closed,desk,',
            "new-4,too,many,fields,here",
        ]
    ),
    "experiment_runs": _make_run_rows(
        (-1, NAN, NAN, [0.5, NAN]),
        (-1, None, None, []),
        (-2, 0.5, 0.0, [0.5]),
        (-2, 0.5, 0.3, [0.4, 0.6]),
        (-2, 0.25, None, [0.25, None]),
    ),
    "run_log_lines": _make_line_rows(
        [
            '\t{"type": "cv_run", "timestamp": "2025-03-09T02:30:00", "cv_score": 1, "fold_scores": []} ',
            '{"timestamp": "2025-03-09T02:30:00", "type": "cv_run", "cv_score": "0.9", "fold_scores": [1, "2"]}',
            '{"timestamp": "2025-03-09T02:30:00", "type": 7, "fold_scores": [null, 1e-1], "status": "a\\u00e9"}',
            '{"timestamp": "2025-03-09T02:30:00", "type": "cv_run"} and more',
            '{"inner": {"timestamp": "2025-03-09T02:30:00"}}',
            '[{"timestamp": "2025-03-09T02:30:00"}]',
            '{"timestamp": "2025-02-29T00:00:00"}',
        ]
    ),
    "documents": [
        {"doc_id": 10**9 + n, "text": text}
        for n, text in enumerate(_EDGE_CASE_TEXTS * 2)
    ],
}


def write_with_edge_cases(source_dir: Path, target_dir: Path) -> str:
    """Copy the input tables to ``target_dir``, appending the edge-case rows to each."""
    for name, rows in EDGE_CASE_ROWS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        combined = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        pq.write_table(combined, target_dir / f"{name}.parquet")
    return str(target_dir)


def write_tables(source_dir: str, target_dir: Path, **tables: list[dict]) -> str:
    """Write input tables containing only the given rows, using the schemas from ``source_dir``."""
    target_dir.mkdir(parents=True, exist_ok=True)
    for name in EDGE_CASE_ROWS:
        schema = pq.read_schema(Path(source_dir) / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def make_delivery_rows(*lines: str) -> list[dict]:
    """Convert raw lines to rows of a delivery table."""
    return _make_line_rows(list(lines))

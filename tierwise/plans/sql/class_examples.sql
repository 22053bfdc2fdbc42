SELECT triage_acuity, row_number() OVER (PARTITION BY triage_acuity ORDER BY patient_id)::INT AS example_num,
       patient_id, chief_complaint_raw
FROM train_texts WHERE chief_complaint_raw IS NOT NULL QUALIFY example_num <= 3

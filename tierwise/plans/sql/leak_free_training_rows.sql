SELECT * EXCLUDE (site_id, triage_nurse_id, ed_los_hours, disposition, triage_acuity), triage_acuity
FROM train_texts LEFT JOIN history USING (patient_id)

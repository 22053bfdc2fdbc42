SELECT patient_id, triage_acuity, chief_complaint_raw, news2_score, gcs_total, pain_score FROM diagnosis_cohort

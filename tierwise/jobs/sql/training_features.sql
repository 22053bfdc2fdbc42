SELECT patient_id, triage_acuity, f.* EXCLUDE (split, patient_id)
FROM feature_summary f JOIN training USING (patient_id) WHERE split = 'train'

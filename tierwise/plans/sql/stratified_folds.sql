SELECT patient_id, triage_acuity, fold FROM folded

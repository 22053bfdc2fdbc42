SELECT patient_id, fold, chief_complaint_raw, triage_acuity, prediction, tier = 1 AS from_lookup, is_error
FROM out_of_fold

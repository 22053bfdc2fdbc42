SELECT split, v.patient_id, triage_acuity, t.patient_id IS NOT NULL AS has_complaint,
       h.patient_id IS NOT NULL AS has_history, chief_complaint_raw, h.* EXCLUDE (patient_id)
FROM (
    SELECT 'train' AS split, patient_id, triage_acuity FROM visits_train
    UNION ALL SELECT 'test', patient_id, NULL FROM visits_test
) v
LEFT JOIN texts t ON t.patient_id = v.patient_id LEFT JOIN history h ON h.patient_id = v.patient_id

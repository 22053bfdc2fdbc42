SELECT patient_id, if(patient_id IN (SELECT patient_id FROM visits_train), 'updated', 'inserted') AS merge_action,
       * EXCLUDE (patient_id)
FROM incoming_visits
UNION ALL BY NAME
SELECT 'kept' AS merge_action, if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan', NULL, COLUMNS(*))
FROM visits_train ANTI JOIN incoming_visits USING (patient_id)

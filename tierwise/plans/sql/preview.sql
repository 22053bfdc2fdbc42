SELECT * FROM visits_train ORDER BY patient_id LIMIT 3

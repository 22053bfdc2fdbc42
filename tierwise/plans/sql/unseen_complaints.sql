SELECT chief_complaint_raw, count(*) AS n_rows, min(patient_id) AS first_patient_id
FROM routed WHERE tier = 3 AND chief_complaint_raw IS NOT NULL GROUP BY 1

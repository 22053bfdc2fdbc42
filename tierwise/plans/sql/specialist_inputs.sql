WITH cells AS (
    SELECT split, patient_id, (triage_acuity = 1)::INT AS is_critical, column_name, v
    FROM numbers SEMI JOIN (FROM both_splits JOIN entries USING (chief_complaint_raw) WHERE tier = 2)
    USING (split, patient_id)
)
FROM (
    SELECT * REPLACE (coalesce(v, median(v) FILTER (split = 'train') OVER (PARTITION BY column_name)) AS v) FROM cells
) PIVOT (min(v) FOR column_name IN (
    'news2_score', 'gcs_total', 'pain_score', 'heart_rate', 'systolic_bp', 'diastolic_bp', 'respiratory_rate', 'spo2',
    'temperature_c', 'shock_index', 'arrival_hour', 'num_comorbidities', 'num_prior_ed_visits_12m'))

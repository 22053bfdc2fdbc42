WITH cohort AS (SELECT * FROM train_texts SEMI JOIN (FROM entries WHERE tier = 2) USING (chief_complaint_raw)),
cohort_medians AS (
    SELECT column_name, median(v) AS cohort_median
    FROM numbers SEMI JOIN cohort USING (patient_id) WHERE split = 'train' GROUP BY 1
)
SELECT column_name, cohort_median,
       (SELECT count(*) FROM entries WHERE tier = 1) AS n_lookup_texts,
       (SELECT count(*) FROM entries WHERE tier = 2) AS n_ambiguous_texts,
       (SELECT count(*) FROM cohort) AS n_cohort,
       (SELECT count(*) FROM cohort WHERE triage_acuity = 1) AS n_critical
FROM unnest([
    'news2_score', 'gcs_total', 'pain_score', 'heart_rate', 'systolic_bp', 'diastolic_bp', 'respiratory_rate', 'spo2',
    'temperature_c', 'shock_index', 'arrival_hour', 'num_comorbidities', 'num_prior_ed_visits_12m']) names (column_name)
LEFT JOIN cohort_medians USING (column_name)

WITH unchanged AS (
    SELECT v.patient_id, news2_score, gcs_total, pain_score, arrival_hour, num_comorbidities, num_prior_ed_visits_12m,
           age_years, arrival_month, num_medications, num_admissions_12m, num_allergies, symptom_hours,
           h.* EXCLUDE (patient_id)
    FROM visits_test v LEFT JOIN history h USING (patient_id)
),
scalars AS (
    SELECT * EXCLUDE (split, tfidf_terms, tfidf_sum)
    FROM feature_summary JOIN unchanged USING (patient_id) WHERE split = 'test'
)
SELECT * FROM scalars UNPIVOT INCLUDE NULLS (feature_value FOR feature_name IN (* EXCLUDE (patient_id)))
WHERE feature_value IS DISTINCT FROM 0
UNION ALL SELECT patient_id, 'tfidf_' || term_index, weight FROM term_weights WHERE split = 'test'

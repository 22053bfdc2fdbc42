-- Views that many statements share.
WITH training AS (
    SELECT * FROM visits_train WHERE triage_acuity BETWEEN 1 AND 5
),
texts AS (SELECT DISTINCT patient_id, chief_complaint_raw FROM chief_complaints),
history AS (SELECT DISTINCT * FROM patient_history),
train_texts AS (SELECT * FROM training LEFT JOIN texts USING (patient_id)),
test_texts AS (SELECT * FROM visits_test LEFT JOIN texts USING (patient_id)),
both_splits AS (
    SELECT 'train' AS split, * FROM train_texts UNION ALL BY NAME SELECT 'test' AS split, * FROM test_texts
),
folded AS (
    SELECT *, ((row_number() OVER (ORDER BY triage_acuity, md5('42:' || patient_id), patient_id) - 1) % 5 + 1)::INT
               AS fold
    FROM train_texts
),
fold_numbers AS (SELECT unnest(range(1, 6))::INT AS fold),
tiers AS (SELECT unnest(range(1, 4))::INT AS tier),

-- The lookup, and the lookup baseline's cross-validation.
entries AS (
    SELECT chief_complaint_raw, count(*) AS n_rows, count(DISTINCT triage_acuity)::INT AS n_acuities,
           if(n_acuities = 1, 1, 2) AS tier, if(n_acuities = 1, min(triage_acuity), NULL) AS lookup_acuity
    FROM train_texts WHERE chief_complaint_raw IS NOT NULL GROUP BY 1
),
routed AS (
    SELECT v.*, coalesce(tier, 3) AS tier, lookup_acuity, coalesce(n_rows, 0) AS n_seen
    FROM test_texts v LEFT JOIN entries USING (chief_complaint_raw)
),
fold_entries AS (
    SELECT k.fold, chief_complaint_raw, if(count(DISTINCT triage_acuity) = 1, 1, 2) AS tier,
           if(tier = 1, min(triage_acuity), NULL) AS lookup_acuity
    FROM fold_numbers k JOIN folded f ON f.fold <> k.fold GROUP BY 1, 2
),
fold_majorities AS (
    SELECT k.fold, triage_acuity AS commonest FROM fold_numbers k JOIN folded f ON f.fold <> k.fold GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY k.fold ORDER BY count(*) DESC, triage_acuity) = 1
),
out_of_fold AS (
    SELECT patient_id, fold, chief_complaint_raw, triage_acuity, coalesce(tier, 3) AS tier, lookup_acuity,
           coalesce(lookup_acuity, commonest) AS prediction, prediction IS DISTINCT FROM triage_acuity AS is_error
    FROM folded LEFT JOIN fold_entries USING (fold, chief_complaint_raw) LEFT JOIN fold_majorities USING (fold)
),
diagnosis_cohort AS (SELECT * FROM train_texts WHERE chief_complaint_raw ILIKE '%glaucoma%'),

-- Visits in long form: one row per visit and column.
numbers AS (
    SELECT split, patient_id, triage_acuity, column_name, if(isnan(v), NULL, v) AS v,
           column_name NOT SIMILAR TO '.*_score|gcs_total|arrival_hour|num_.*' AS is_vital
    FROM both_splits UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        systolic_bp, diastolic_bp, mean_arterial_pressure, pulse_pressure, respiratory_rate, temperature_c,
        shock_index, heart_rate, spo2, weight_kg, height_cm, bmi,
        news2_score, gcs_total, pain_score, arrival_hour, num_comorbidities, num_prior_ed_visits_12m))
),
categories AS (
    SELECT split, patient_id, column_name, category_value
    FROM both_splits UNPIVOT INCLUDE NULLS (category_value FOR column_name IN (
        arrival_mode, sex, age_band, spoken_language, payer, referral_source, arrival_weekday, work_shift,
        pain_site, alertness, home_district))
),
missing_counts AS (
    SELECT column_name, row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS missing_rank, n_missing,
           n_missing / nullif((SELECT count(*) FROM visits_train), 0) AS missing_rate
    FROM (
        SELECT count(if(COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan', 1, NULL))
        FROM visits_train
    ) UNPIVOT (n_missing FOR column_name IN (*))
),

-- Fitted features.
medians AS (
    SELECT column_name, count(v) AS n_values, count(*) - count(v) AS n_missing, median(v) AS median_value
    FROM numbers WHERE split = 'train' AND is_vital GROUP BY 1
),
filled_vitals AS (
    FROM (
        SELECT split, patient_id, column_name, coalesce(v, median_value) AS v
        FROM numbers LEFT JOIN medians USING (column_name)
    ) PIVOT (min(v) FOR column_name IN (
        'systolic_bp', 'diastolic_bp', 'mean_arterial_pressure', 'pulse_pressure', 'respiratory_rate', 'temperature_c',
        'shock_index', 'heart_rate', 'spo2', 'weight_kg', 'height_cm', 'bmi'))
),
derived AS (
    SELECT split, patient_id,
           f.respiratory_rate * f.spo2 AS resp_x_spo2,
           f.heart_rate * f.systolic_bp AS hr_x_sbp,
           gcs_total::DOUBLE * news2_score AS gcs_x_news2,
           pain_score::DOUBLE * news2_score AS pain_x_news2,
           num_prior_ed_visits_12m::DOUBLE * num_comorbidities AS ed_visits_x_comorbid,
           coalesce(list_sum(list_value(*COLUMNS('^hx_'))), 0)::INT AS total_comorbidities
    FROM both_splits JOIN filled_vitals f USING (split, patient_id) LEFT JOIN history USING (patient_id)
),
shares AS (
    SELECT column_name, category_value, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM categories WHERE split = 'train' AND category_value IS NOT NULL GROUP BY 1, 2
),
encoded AS (
    FROM (
        SELECT split, patient_id, column_name, coalesce(share, 0) AS share
        FROM categories LEFT JOIN shares USING (column_name, category_value)
    ) PIVOT (min(share) AS enc FOR column_name IN (
        'arrival_mode', 'sex', 'age_band', 'spoken_language', 'payer', 'referral_source', 'arrival_weekday',
        'work_shift', 'pain_site', 'alertness', 'home_district'))
),
visit_terms AS (
    SELECT split, patient_id, term, count(*) AS term_count
    FROM (
        SELECT split, patient_id, unnest(w || [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]) AS term
        FROM (
            SELECT *, regexp_extract_all(lower(coalesce(chief_complaint_raw, 'unknown')), '[\pL\pN_]{2,}') AS w
            FROM both_splits
        )
    ) GROUP BY ALL
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, n_docs, n_occurrences,
           ln((1 + (SELECT count(*) FROM training)) / (1 + n_docs)) + 1 AS idf
    FROM (
        SELECT term, count(*) AS n_docs, sum(term_count)::BIGINT AS n_occurrences
        FROM visit_terms WHERE split = 'train' GROUP BY 1 HAVING n_docs >= 2
        ORDER BY n_occurrences DESC, term LIMIT 2000
    )
),
term_weights AS (
    SELECT split, patient_id, term, term_index, w / sqrt(sum(w * w) OVER (PARTITION BY split, patient_id)) AS weight
    FROM (SELECT *, (1 + ln(term_count)) * idf AS w FROM visit_terms JOIN vocabulary USING (term))
),
feature_summary AS (
    SELECT * REPLACE (coalesce(tfidf_terms, 0)::INT AS tfidf_terms, coalesce(tfidf_sum, 0) AS tfidf_sum)
    FROM filled_vitals JOIN derived USING (split, patient_id) JOIN encoded USING (split, patient_id)
    LEFT JOIN (
        SELECT split, patient_id, count(*) AS tfidf_terms, sum(weight) AS tfidf_sum FROM term_weights GROUP BY ALL
    ) USING (split, patient_id)
),

-- Deliveries.
sound_csv_lines AS (
    SELECT kind, line_id,
           [if(x IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null'), NULL, x) FOR x IN [
               if(y LIKE '"%', replace(y[2:-2], '""', '"'), y)
               FOR y IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,"]*)', 1)]] AS f
    FROM (SELECT 'visit' AS kind, * FROM visit_csv_lines UNION ALL SELECT 'complaint', * FROM complaint_csv_lines)
    WHERE trim(line_text, ' ') <> '' AND NOT starts_with(line_text, 'patient_id,')
      AND regexp_full_match(',' || line_text, '(,("(?:[^"]|"")*"|[^,"]*))+')
),
delivered_visits AS (
    SELECT line_id, f[1] AS patient_id, f[2] AS site_id, f[3] AS triage_nurse_id,
           d[4] AS systolic_bp, d[5] AS diastolic_bp, d[6] AS mean_arterial_pressure, d[7] AS pulse_pressure,
           d[8] AS respiratory_rate, d[9] AS temperature_c, d[10] AS shock_index, d[11] AS heart_rate,
           d[12] AS spo2, d[13] AS weight_kg, d[14] AS height_cm, d[15] AS bmi,
           n[16] AS news2_score, n[17] AS gcs_total, n[18] AS pain_score, n[19] AS arrival_hour,
           n[20] AS num_comorbidities, n[21] AS num_prior_ed_visits_12m, n[22] AS age_years, n[23] AS arrival_month,
           n[24] AS num_medications, n[25] AS num_admissions_12m, n[26] AS num_allergies, n[27] AS symptom_hours,
           f[28] AS arrival_mode, f[29] AS sex, f[30] AS age_band, f[31] AS spoken_language, f[32] AS payer,
           f[33] AS referral_source, f[34] AS arrival_weekday, f[35] AS work_shift, f[36] AS pain_site,
           f[37] AS alertness, f[38] AS home_district, d[39] AS ed_los_hours, f[40] AS disposition,
           n[41] AS triage_acuity
    FROM (
        SELECT *,
               [if(x SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', try_cast(x AS DOUBLE), NULL) FOR x IN f] AS d,
               [if(x SIMILAR TO '[+-]?\d+', try_cast(x AS INT), NULL) FOR x IN f] AS n
        FROM sound_csv_lines WHERE kind = 'visit' AND len(f) = 41 AND f[1] IS NOT NULL
    )
    WHERE list_count(d[4:15] || [d[39]]) = list_count(f[4:15] || [f[39]])
      AND list_count(n[16:27] || [n[41]]) = list_count(f[16:27] || [f[41]])
),
delivered_complaints AS (
    SELECT line_id, f[1] AS patient_id, f[2] AS chief_complaint_raw, f[3] AS entry_channel,
           if(strftime(try_cast(f[4] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = f[4], try_cast(f[4] AS TIMESTAMP), NULL)
               AS recorded_at
    FROM sound_csv_lines WHERE kind = 'complaint' AND len(f) = 4 AND f[1] IS NOT NULL
),
incoming_visits AS (
    SELECT * EXCLUDE (line_id) FROM delivered_visits WHERE triage_acuity BETWEEN 1 AND 5
    QUALIFY line_id = max(line_id) OVER (PARTITION BY patient_id)
),
incoming_complaints AS (
    SELECT * FROM delivered_complaints QUALIFY line_id = max(line_id) OVER (PARTITION BY patient_id)
),

-- Runs.
runs AS (
    SELECT *, row_number() OVER in_order AS run_num, cv_score - lag(cv_score) OVER in_order AS score_delta
    FROM (
        SELECT * REPLACE (if(isnan(cv_score), NULL, cv_score) AS cv_score, if(isnan(cv_std), NULL, cv_std) AS cv_std)
        FROM experiment_runs WHERE run_type = 'cv_run'
    )
    WINDOW in_order AS (PARTITION BY experiment_id ORDER BY logged_at, run_id)
),
log_records AS (
    SELECT line_id, try_cast(j ->> 'timestamp' AS TIMESTAMP) AS logged_at,
           if(json_type(j, 'cv_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(j -> 'cv_score' AS DOUBLE), NULL)
               AS cv_score,
           if(json_type(j, 'cv_std') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(j -> 'cv_std' AS DOUBLE), NULL)
               AS cv_std,
           if((j ->> 'fold_scores') SIMILAR TO '\[([-+.,\deE]|null)*\]' AND json_type(j, 'fold_scores') = 'ARRAY',
              try_cast(j -> 'fold_scores' AS DOUBLE[]), NULL) AS fold_scores,
           if(json_type(j, 'type') = 'VARCHAR', j ->> 'type', NULL) AS run_type,
           if(json_type(j, 'status') = 'VARCHAR', j ->> 'status', NULL) AS run_status,
           json_exists(j, 'type') AS has_type
    FROM (SELECT line_id, try_cast(line_text AS JSON) AS j FROM run_log_lines)
    WHERE strftime(logged_at, '%Y-%m-%dT%H:%M:%S') = (j ->> 'timestamp')
)

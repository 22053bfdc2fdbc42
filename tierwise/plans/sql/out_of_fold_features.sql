WITH vitals AS (
    SELECT patient_id, fold, column_name, v
    FROM numbers JOIN folded USING (patient_id) WHERE split = 'train' AND is_vital
),
choices AS (
    SELECT patient_id, fold, column_name, category_value
    FROM categories JOIN folded USING (patient_id) WHERE split = 'train'
),
outside_medians AS (
    SELECT k.fold, column_name, median(v) AS median_value
    FROM fold_numbers k JOIN vitals f ON f.fold <> k.fold GROUP BY ALL
),
outside_shares AS (
    SELECT k.fold, column_name, category_value,
           count(*) / sum(count(*)) OVER (PARTITION BY k.fold, column_name) AS share
    FROM fold_numbers k JOIN choices f ON f.fold <> k.fold WHERE category_value IS NOT NULL GROUP BY 1, 2, 3
)
FROM (
    SELECT patient_id, fold, column_name, coalesce(v, median_value) AS v
    FROM vitals LEFT JOIN outside_medians USING (fold, column_name)
    UNION ALL
    SELECT patient_id, fold, column_name || '_enc', coalesce(share, 0)
    FROM choices LEFT JOIN outside_shares USING (fold, column_name, category_value)
) PIVOT (min(v) FOR column_name IN (
    'systolic_bp', 'diastolic_bp', 'mean_arterial_pressure', 'pulse_pressure', 'respiratory_rate', 'temperature_c',
    'shock_index', 'heart_rate', 'spo2', 'weight_kg', 'height_cm', 'bmi',
    'arrival_mode_enc', 'sex_enc', 'age_band_enc', 'spoken_language_enc', 'payer_enc', 'referral_source_enc',
    'arrival_weekday_enc', 'work_shift_enc', 'pain_site_enc', 'alertness_enc', 'home_district_enc'))

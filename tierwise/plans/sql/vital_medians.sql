SELECT column_name, coalesce(n_values, 0) AS n_values, coalesce(n_missing, 0) AS n_missing, median_value
FROM (DESCRIBE SELECT * EXCLUDE (split, patient_id) FROM filled_vitals) LEFT JOIN medians USING (column_name)

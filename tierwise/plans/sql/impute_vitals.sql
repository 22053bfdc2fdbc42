SELECT * EXCLUDE (split)
FROM filled_vitals JOIN (
    SELECT patient_id, count(median_value) FILTER (v IS NULL)::INT AS n_filled
    FROM numbers LEFT JOIN medians USING (column_name) WHERE split = 'test' GROUP BY 1
) USING (patient_id)
WHERE split = 'test'

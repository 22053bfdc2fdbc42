SELECT * EXCLUDE (split)
FROM encoded JOIN (
    SELECT patient_id, (count(category_value) - count(share))::INT AS n_unseen
    FROM categories LEFT JOIN shares USING (column_name, category_value) WHERE split = 'test' GROUP BY 1
) USING (patient_id)
WHERE split = 'test'

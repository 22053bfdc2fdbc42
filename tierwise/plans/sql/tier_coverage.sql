SELECT tier, count(patient_id) AS n_rows, count(DISTINCT chief_complaint_raw) AS n_texts,
       100 * n_rows / nullif((SELECT count(*) FROM visits_test), 0) AS pct_rows
FROM tiers LEFT JOIN routed USING (tier) GROUP BY 1

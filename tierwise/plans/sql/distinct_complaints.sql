SELECT site_id, count(chief_complaint_raw) AS n_rows, count(DISTINCT chief_complaint_raw) AS n_texts
FROM train_texts GROUP BY 1

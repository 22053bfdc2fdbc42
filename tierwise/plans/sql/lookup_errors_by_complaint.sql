SELECT chief_complaint_raw, count(*) FILTER (is_error) AS n_errors, count(*) AS n_rows,
       row_number() OVER (ORDER BY n_errors DESC, chief_complaint_raw) AS error_rank
FROM out_of_fold WHERE chief_complaint_raw IS NOT NULL GROUP BY 1 HAVING n_errors > 0

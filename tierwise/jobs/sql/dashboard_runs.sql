SELECT line_id, row_number() OVER in_order AS run_num, logged_at, cv_score, cv_std, run_status,
       cv_score - lag(cv_score) OVER in_order AS score_delta,
       coalesce(cv_score = max(cv_score) OVER (), false) AS is_best
FROM log_records
WHERE run_type = 'cv_run' OR NOT EXISTS (FROM log_records WHERE has_type)
WINDOW in_order AS (ORDER BY logged_at, line_id)

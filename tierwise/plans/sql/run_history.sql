SELECT run_id, experiment_id, run_num, logged_at, cv_score, cv_std, run_status, score_delta,
       coalesce(cv_score = max(cv_score) OVER (PARTITION BY experiment_id), false) AS is_best
FROM runs

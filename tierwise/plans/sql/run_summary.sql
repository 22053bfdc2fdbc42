SELECT experiment_id, count(*) OVER whole AS n_runs, max(cv_score) OVER whole AS best_score,
       run_id AS latest_run_id, cv_score AS latest_score, score_delta AS latest_delta
FROM runs WINDOW whole AS (PARTITION BY experiment_id) QUALIFY run_num = n_runs

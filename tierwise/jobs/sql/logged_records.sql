SELECT run_id, experiment_id, strftime(logged_at, '%Y-%m-%dT%H:%M:%S') AS timestamp_text,
       if(isfinite(cv_score), cv_score, NULL) AS cv_score, if(isfinite(cv_std), cv_std, NULL) AS cv_std,
       [if(isfinite(x), x, NULL) FOR x IN fold_scores] AS fold_scores, run_type, run_status
FROM experiment_runs

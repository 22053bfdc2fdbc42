SELECT run_id, experiment_id, len(fold_scores)::INT AS n_folds,
       list_avg(fold_scores) AS fold_mean, list_stddev_pop(fold_scores) AS fold_std,
       coalesce(abs(cv_score - fold_mean) > 1e-6, true) AS score_differs,
       coalesce(abs(cv_std - fold_std) > 1e-6, true) AS std_differs
FROM (SELECT * REPLACE ([if(isfinite(x), x, NULL) FOR x IN fold_scores] AS fold_scores) FROM runs)
WHERE n_folds > 0 AND list_count(fold_scores) = n_folds AND (score_differs OR std_differs)

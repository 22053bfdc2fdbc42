SELECT experiment_id, max(cv_score) AS best_score,
       row_number() OVER (ORDER BY best_score DESC NULLS LAST, experiment_id) AS place
FROM runs GROUP BY 1

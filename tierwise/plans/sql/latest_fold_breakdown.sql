SELECT experiment_id, fold::INT AS fold, run_id, 'Fold ' || fold AS fold_label, fold_scores[fold] AS fold_score
FROM (
    SELECT *, generate_subscripts(fold_scores, 1) AS fold
    FROM (FROM runs QUALIFY run_num = count(*) OVER (PARTITION BY experiment_id))
)

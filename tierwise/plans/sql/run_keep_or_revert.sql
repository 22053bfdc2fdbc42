SELECT run_id, experiment_id, cv_score, best_before, cv_score - best_before AS gain,
       if(cv_score IS NOT NULL AND (best_before IS NULL OR best_before < cv_score), 'keep', 'revert') AS decision
FROM (
    SELECT *, max(cv_score) OVER (
        PARTITION BY experiment_id ORDER BY run_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
    FROM runs
)
WHERE run_status = 'pending_keep_or_revert'

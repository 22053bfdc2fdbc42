SELECT *, avg(fold_score) OVER () AS cv_score, stddev_pop(fold_score) OVER () AS cv_std
FROM (
    SELECT fold, count(*) AS n_valid, count(*) FILTER (NOT is_error) AS n_correct, n_correct / n_valid AS fold_score
    FROM out_of_fold GROUP BY 1
)

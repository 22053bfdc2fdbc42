SELECT triage_acuity, count(*) AS n_valid, count(*) FILTER (NOT is_error) AS n_correct, n_correct / n_valid AS accuracy
FROM out_of_fold GROUP BY 1

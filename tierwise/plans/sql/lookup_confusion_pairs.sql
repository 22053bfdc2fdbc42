SELECT triage_acuity AS true_acuity, prediction AS predicted_acuity, count(*) AS n_errors
FROM out_of_fold WHERE is_error GROUP BY 1, 2

SELECT count(*) AS n_rows, count(*) - count(triage_acuity) AS n_null,
       count(*) FILTER (triage_acuity < 1) AS n_below, count(*) FILTER (triage_acuity > 5) AS n_above,
       min(triage_acuity) AS min_label, max(triage_acuity) AS max_label, n_null + n_below + n_above = 0 AS passed
FROM visits_train

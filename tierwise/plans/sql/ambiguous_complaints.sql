SELECT chief_complaint_raw, count(DISTINCT triage_acuity)::INT AS n_acuities, count(*) AS n_rows,
       count(*) FILTER (triage_acuity = 1) AS n_acuity_1, count(*) FILTER (triage_acuity = 2) AS n_acuity_2,
       count(*) FILTER (triage_acuity = 3) AS n_acuity_3, count(*) FILTER (triage_acuity = 4) AS n_acuity_4,
       count(*) FILTER (triage_acuity = 5) AS n_acuity_5
FROM train_texts WHERE chief_complaint_raw IS NOT NULL GROUP BY 1 HAVING n_acuities > 1

SELECT triage_acuity, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, triage_acuity) = 1 AS is_largest
FROM visits_train WHERE triage_acuity IS NOT NULL GROUP BY 1

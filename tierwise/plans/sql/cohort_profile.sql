SELECT triage_acuity, count(*) AS n_rows, count(DISTINCT chief_complaint_raw) AS n_texts,
       (SELECT count(*) FROM diagnosis_cohort) AS cohort_rows, count(*) / sum(count(*)) OVER () AS share
FROM diagnosis_cohort GROUP BY 1

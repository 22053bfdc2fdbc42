WITH points AS (
    SELECT triage_acuity, column_name, v::DOUBLE AS v
    FROM diagnosis_cohort UNPIVOT (v FOR column_name IN (news2_score, gcs_total, pain_score))
    WHERE triage_acuity <= 2
),
ranges AS (
    SELECT triage_acuity, column_name, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS lo,
           max(v) + margin AS hi
    FROM points GROUP BY 1, 2
),
counts AS (
    SELECT triage_acuity, column_name, least(15, 1 + floor(15 * (v - lo) / (hi - lo)))::INT AS bin_num, count(*) AS n
    FROM points JOIN ranges USING (triage_acuity, column_name) GROUP BY ALL
)
SELECT triage_acuity, column_name, bin_num, lo + (bin_num - 1) * (hi - lo) / 15 AS bin_low,
       lo + bin_num * (hi - lo) / 15 AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(1, 16))::INT AS bin_num FROM ranges)
LEFT JOIN counts USING (triage_acuity, column_name, bin_num)

WITH points AS (SELECT *, if(isfinite(v), v, NULL) AS f FROM numbers WHERE split = 'train' AND NOT isnan(v)),
ranges AS (
    SELECT triage_acuity, column_name, if(min(f) = max(f), 0.5, 0) AS margin, min(f) - margin AS lo,
           max(f) + margin AS hi
    FROM points GROUP BY 1, 2
),
counts AS (
    SELECT triage_acuity, column_name, count(*) AS n,
           if(f IS NULL, if(v < 0, 1, 15), least(15, 1 + floor(15 * (f - lo) / (hi - lo))))::INT AS bin_num
    FROM points JOIN ranges USING (triage_acuity, column_name) GROUP BY ALL
)
SELECT triage_acuity, column_name, bin_num, lo + (bin_num - 1) * (hi - lo) / 15 AS bin_low,
       lo + bin_num * (hi - lo) / 15 AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(1, 16))::INT AS bin_num FROM ranges)
LEFT JOIN counts USING (triage_acuity, column_name, bin_num)

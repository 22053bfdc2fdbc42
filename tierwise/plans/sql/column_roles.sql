WITH enriched AS (SELECT * FROM visits_train LEFT JOIN texts USING (patient_id) LEFT JOIN history USING (patient_id)),
cleaned AS (
    SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan', NULL, COLUMNS(*)) FROM enriched
),
counted AS (
    SELECT {'kind': typeof(min(COLUMNS(*))), 'n_missing': count(*) - count(COLUMNS(*)),
            'n_distinct': count(DISTINCT COLUMNS(*))}
    FROM cleaned
)
SELECT column_name,
       CASE WHEN column_name = 'patient_id' THEN 'id'
            WHEN column_name = 'triage_acuity' THEN 'label'
            WHEN column_name IN ('ed_los_hours', 'disposition') THEN 'leakage'
            WHEN column_name IN ('triage_nurse_id', 'site_id') THEN 'dropped'
            WHEN column_name = 'chief_complaint_raw' THEN 'text'
            WHEN c.kind = 'DOUBLE' THEN 'vital'
            WHEN starts_with(column_name, 'hx_') THEN 'flag'
            WHEN c.kind = 'VARCHAR' THEN 'category'
            ELSE 'numeric' END AS column_role,
       column_role NOT IN ('id', 'label', 'leakage', 'dropped') AS is_feature, c.n_missing, c.n_distinct
FROM counted UNPIVOT (c FOR column_name IN (*))

WITH as_text AS (
    SELECT fold, triage_acuity, '' AS constant,
           CASE WHEN typeof(COLUMNS(* EXCLUDE (patient_id, fold, triage_acuity))) = 'DOUBLE' THEN 'number ' ELSE '=' END
               || COLUMNS(* EXCLUDE (patient_id, fold, triage_acuity))::TEXT
    FROM (FROM folded LEFT JOIN history USING (patient_id))
),
cells AS (
    SELECT fold, triage_acuity, column_name,
           CASE WHEN v IS NULL OR v LIKE 'number %nan' THEN 'missing' WHEN v = 'number -0.0' THEN 'number 0.0' ELSE v END
               AS own_value
    FROM as_text UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (fold, triage_acuity))))
),
answers AS (
    SELECT k.fold, column_name, own_value, triage_acuity AS answer
    FROM fold_numbers k JOIN cells c ON c.fold <> k.fold GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY k.fold, column_name, own_value ORDER BY count(*) DESC, triage_acuity) = 1
),
scores AS (
    SELECT column_name, count(*) AS n_rows, count(*) FILTER (coalesce(answer, commonest) = triage_acuity) AS n_correct,
           count(*) FILTER (answer IS NULL) AS n_unseen, n_correct / n_rows AS accuracy
    FROM cells LEFT JOIN answers USING (fold, column_name, own_value) LEFT JOIN fold_majorities USING (fold)
    GROUP BY 1
)
SELECT *, (SELECT accuracy FROM scores WHERE column_name = 'constant') AS baseline_accuracy
FROM scores WHERE column_name <> 'constant'

WITH labels AS (
    SELECT patient_id, triage_acuity FROM incoming_visits
    UNION ALL SELECT patient_id, triage_acuity FROM training ANTI JOIN incoming_visits USING (patient_id)
),
merged_texts AS (
    SELECT patient_id, chief_complaint_raw FROM incoming_complaints
    UNION ALL SELECT * FROM texts ANTI JOIN incoming_complaints USING (patient_id)
),
rebuilt AS (
    SELECT chief_complaint_raw, count(*) AS n_rows, if(count(DISTINCT triage_acuity) = 1, 1, 2) AS tier,
           if(tier = 1, min(triage_acuity), NULL) AS lookup_acuity
    FROM labels JOIN merged_texts USING (patient_id) WHERE chief_complaint_raw IS NOT NULL GROUP BY 1
)
SELECT chief_complaint_raw,
       coalesce(e.tier, 3) AS old_tier, e.lookup_acuity AS old_acuity, coalesce(e.n_rows, 0) AS old_rows,
       coalesce(r.tier, 3) AS new_tier, r.lookup_acuity AS new_acuity, coalesce(r.n_rows, 0) AS new_rows
FROM entries e FULL JOIN rebuilt r USING (chief_complaint_raw)
WHERE old_tier <> new_tier OR old_acuity IS DISTINCT FROM new_acuity

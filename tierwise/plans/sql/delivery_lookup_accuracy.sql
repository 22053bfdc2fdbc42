WITH new_visits AS (
    SELECT patient_id, coalesce(tier, 3) AS tier, seen
    FROM incoming_visits ANTI JOIN visits_train USING (patient_id)
    LEFT JOIN incoming_complaints USING (patient_id)
    LEFT JOIN entries USING (chief_complaint_raw)
    LEFT JOIN (SELECT DISTINCT chief_complaint_raw, triage_acuity, true AS seen FROM train_texts)
        USING (chief_complaint_raw, triage_acuity)
)
SELECT tier, count(patient_id) AS n_visits, count(seen) AS n_agreeing, n_agreeing / nullif(n_visits, 0) AS agreement
FROM tiers LEFT JOIN new_visits USING (tier) GROUP BY 1

SELECT patient_id,
       coalesce(lookup_acuity, (SELECT triage_acuity FROM training GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))
           AS triage_acuity
FROM routed

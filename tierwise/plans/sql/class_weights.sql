SELECT patient_id, triage_acuity, triage_acuity - 1 AS class_index,
       count(*) OVER () / (count(DISTINCT triage_acuity) OVER () * count(*) OVER (PARTITION BY triage_acuity)) AS weight
FROM training

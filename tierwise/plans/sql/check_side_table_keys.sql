WITH ids AS (
    SELECT 'chief_complaints' AS side, patient_id, count(*) AS n FROM chief_complaints GROUP BY ALL
    UNION ALL SELECT 'patient_history', patient_id, count(*) FROM patient_history GROUP BY ALL
)
SELECT side_table, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_ids, count(*) FILTER (n > 1) AS n_repeated_ids,
       count(n) FILTER (train.patient_id IS NULL AND test.patient_id IS NULL) AS n_orphan_ids,
       (SELECT count(*) FROM visits_train) - count(train.patient_id) AS n_train_unmatched,
       (SELECT count(*) FROM visits_test) - count(test.patient_id) AS n_test_unmatched,
       n_repeated_ids = 0 AS is_unique
FROM (VALUES ('chief_complaints'), ('patient_history')) sides (side_table)
LEFT JOIN ids ON side = side_table
LEFT JOIN visits_train train ON train.patient_id = ids.patient_id
LEFT JOIN visits_test test ON test.patient_id = ids.patient_id
GROUP BY 1

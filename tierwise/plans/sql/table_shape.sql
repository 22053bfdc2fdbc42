SELECT 'visits_train' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (DESCRIBE visits_train))::INT AS n_columns
FROM visits_train
UNION ALL SELECT 'visits_test', count(*), (SELECT count(*) FROM (DESCRIBE visits_test))::INT FROM visits_test
UNION ALL SELECT 'chief_complaints', count(*), (SELECT count(*) FROM (DESCRIBE chief_complaints))::INT
FROM chief_complaints
UNION ALL SELECT 'patient_history', count(*), (SELECT count(*) FROM (DESCRIBE patient_history))::INT
FROM patient_history

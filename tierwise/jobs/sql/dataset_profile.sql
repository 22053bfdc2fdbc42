SELECT 'rows' AS section, 'visits_train' AS item, count(*)::DOUBLE AS amount FROM visits_train
UNION ALL SELECT 'rows', 'visits_test', count(*) FROM visits_test
UNION ALL SELECT 'rows', 'chief_complaints', count(*) FROM chief_complaints
UNION ALL SELECT 'rows', 'patient_history', count(*) FROM patient_history
UNION ALL SELECT 'columns', 'visits_train', count(*) FROM (DESCRIBE visits_train)
UNION ALL SELECT 'columns', 'visits_test', count(*) FROM (DESCRIBE visits_test)
UNION ALL SELECT 'columns', 'chief_complaints', count(*) FROM (DESCRIBE chief_complaints)
UNION ALL SELECT 'columns', 'patient_history', count(*) FROM (DESCRIBE patient_history)
UNION ALL SELECT 'acuity', triage_acuity::TEXT, count(*) FROM visits_train WHERE triage_acuity IS NOT NULL GROUP BY 2
UNION ALL SELECT 'missing', column_name, missing_rate FROM missing_counts WHERE missing_rank <= 15
UNION ALL SELECT 'texts', 'distinct', count(*) FROM entries
UNION ALL SELECT 'texts', 'unambiguous', count(*) FROM entries WHERE tier = 1
UNION ALL SELECT 'texts', 'ambiguous', count(*) FROM entries WHERE tier = 2

SELECT patient_id, chief_complaint_raw
FROM test_texts SEMI JOIN (FROM entries WHERE n_acuities > 1) USING (chief_complaint_raw)

SELECT patient_id, chief_complaint_raw FROM test_texts ANTI JOIN entries USING (chief_complaint_raw)

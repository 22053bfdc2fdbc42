SELECT patient_id, chief_complaint_raw, lookup_acuity AS prediction FROM routed WHERE tier = 1

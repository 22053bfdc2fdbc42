SELECT patient_id, if(line_id IS NULL, t.chief_complaint_raw, i.chief_complaint_raw) AS chief_complaint_raw, line_id,
       CASE WHEN t.patient_id IS NULL THEN 'inserted'
            WHEN line_id IS NOT NULL AND t.chief_complaint_raw IS DISTINCT FROM i.chief_complaint_raw THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM texts t FULL JOIN incoming_complaints i USING (patient_id)

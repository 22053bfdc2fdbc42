SELECT chief_complaint_raw, lookup_acuity AS triage_acuity, n_rows FROM entries WHERE tier = 1

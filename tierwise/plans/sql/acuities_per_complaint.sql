SELECT chief_complaint_raw, n_rows, n_acuities FROM entries

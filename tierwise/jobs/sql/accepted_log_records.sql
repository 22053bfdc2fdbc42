SELECT * EXCLUDE (has_type) FROM log_records

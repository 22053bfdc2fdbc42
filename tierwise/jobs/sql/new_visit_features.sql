SELECT * EXCLUDE (split) FROM feature_summary WHERE split = 'test'

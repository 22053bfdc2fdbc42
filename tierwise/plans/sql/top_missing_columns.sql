SELECT * FROM missing_counts WHERE missing_rank <= 15

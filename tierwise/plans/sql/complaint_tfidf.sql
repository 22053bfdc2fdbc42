SELECT * FROM term_weights

SELECT patient_id, term, if(contains(term, ' '), 2, 1) AS n_words, term_count FROM visit_terms WHERE split = 'train'

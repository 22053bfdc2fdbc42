SELECT count(*) AS n_texts, count(*) FILTER (tier = 1) AS n_unambiguous, count(*) FILTER (tier = 2) AS n_ambiguous,
       100 * n_unambiguous / nullif(n_texts, 0) AS pct_unambiguous,
       100 * n_ambiguous / nullif(n_texts, 0) AS pct_ambiguous
FROM entries

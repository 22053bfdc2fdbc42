WITH kept AS (
    SELECT k.fold, term, count(*) AS n_docs, sum(term_count)::BIGINT AS n_occurrences
    FROM visit_terms JOIN folded f USING (patient_id) JOIN fold_numbers k ON f.fold <> k.fold
    WHERE split = 'train' GROUP BY 1, 2 HAVING n_docs >= 2
    QUALIFY row_number() OVER (PARTITION BY k.fold ORDER BY n_occurrences DESC, term) <= 2000
)
SELECT fold, term, (row_number() OVER (PARTITION BY fold ORDER BY term) - 1)::INT AS term_index, n_docs, n_occurrences,
       ln((1 + (SELECT count(*) FROM folded WHERE folded.fold <> kept.fold)) / (1 + n_docs)) + 1 AS idf
FROM kept

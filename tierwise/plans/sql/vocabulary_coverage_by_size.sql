WITH ranked AS (SELECT term, row_number() OVER (ORDER BY n_occurrences DESC, term) AS place FROM vocabulary),
occurrences AS (SELECT * FROM visit_terms LEFT JOIN ranked USING (term) WHERE split = 'test')
SELECT max_terms, n_terms, n_covered_visits, (SELECT count(*) FROM visits_test) - n_covered_visits AS n_empty_visits,
       (SELECT sum(if(place <= max_terms, term_count, 0)) / sum(term_count) FROM occurrences) AS occurrence_share
FROM (
    SELECT max_terms, (SELECT count(*) FROM ranked WHERE place <= max_terms)::INT AS n_terms,
           (SELECT count(DISTINCT patient_id) FROM occurrences WHERE place <= max_terms) AS n_covered_visits
    FROM (SELECT unnest([50, 150, 300, 500, 1000, 2000]) AS max_terms)
)

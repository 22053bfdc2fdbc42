WITH words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, 'unknown')), '[\pL\pN_]{2,}') AS w FROM documents
),
counts AS (
    SELECT doc_id, term, count(*) AS n
    FROM (SELECT doc_id, unnest(w || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(w, w[2:], true)]) AS term
          FROM words)
    GROUP BY ALL
),
kept AS (
    SELECT *, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index
    FROM (SELECT term, count(*) AS n_docs
          FROM counts GROUP BY 1 HAVING n_docs >= 2 ORDER BY sum(n) DESC, term LIMIT 2000)
)
SELECT doc_id, term, term_index, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight
FROM (
    SELECT *, (1 + ln(n)) * (1 + ln((1 + (SELECT count(*) FROM documents)) / (1 + n_docs))) AS w
    FROM counts JOIN kept USING (term)
)

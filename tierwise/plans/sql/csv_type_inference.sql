WITH cells AS (
    SELECT generate_subscripts(f, 1) AS field_number, unnest(f) AS x
    FROM sound_csv_lines WHERE kind = 'visit' AND len(f) = 41
),
names AS (SELECT column_name, (row_number() OVER ())::INT AS field_number FROM (DESCRIBE visits_train))
SELECT column_name, names.field_number, count(cells.field_number) - count(x) AS n_missing,
       count(x) FILTER (x SIMILAR TO '[+-]?\d+') AS n_integer,
       count(x) FILTER (x SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') - n_integer AS n_decimal,
       count(x) - n_integer - n_decimal AS n_other,
       CASE WHEN n_other > 0 THEN 'string' WHEN n_decimal > 0 OR n_missing > 0 THEN 'double' ELSE 'bigint' END
           AS inferred_type
FROM names LEFT JOIN cells ON cells.field_number = names.field_number GROUP BY 1, 2

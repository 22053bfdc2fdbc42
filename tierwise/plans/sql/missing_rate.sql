SELECT column_name, missing_rate AS train_rate, test_rate
FROM missing_counts LEFT JOIN (
    FROM (
        SELECT avg((COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan')::INT)
        FROM visits_test
    ) UNPIVOT (test_rate FOR column_name IN (*))
) USING (column_name)

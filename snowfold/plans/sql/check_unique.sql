-- Repeated values in unique warehouse columns; none for a clean build.
WITH {warehouse}
SELECT 'dim_customer' AS tbl, 'email' AS col, email AS val, COUNT(*) AS occurrences
FROM dim_customer GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_date', 'full_date', strftime(full_date, '%Y-%m-%d'), COUNT(*) FROM dim_date GROUP BY full_date HAVING COUNT(*) > 1

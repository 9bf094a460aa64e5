-- Required warehouse columns holding NULLs; none for a clean build.
WITH {warehouse},
counts AS (
    SELECT 'fact_sales' AS tbl, 'customer_id' AS col, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM fact_sales
    UNION ALL SELECT 'dim_customer', 'email', COUNT(*) FILTER (WHERE email IS NULL) FROM dim_customer
    UNION ALL SELECT 'dim_date', 'full_date', COUNT(*) FILTER (WHERE full_date IS NULL) FROM dim_date
)
SELECT tbl, col, null_count FROM counts WHERE null_count > 0

-- Child keys without a parent row; none for a clean build.
WITH {warehouse}
SELECT 'fact_sales' AS tbl, 'customer_id' AS col, customer_id AS val, COUNT(*) AS occurrences
FROM fact_sales WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY customer_id
UNION ALL
SELECT 'dim_pet', 'type_id', type_id, COUNT(*)
FROM dim_pet WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT type_id FROM dim_pet_type) GROUP BY type_id

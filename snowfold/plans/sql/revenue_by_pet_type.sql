-- Sales to customers owning each pet type, each sale counted once per owned type.
WITH {warehouse},
owned AS (SELECT DISTINCT customer_id, type_id FROM dim_pet)
SELECT t.type_name, COUNT(*) AS sales_count, CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN owned o USING (customer_id) JOIN dim_pet_type t USING (type_id)
GROUP BY t.type_id, t.type_name
ORDER BY revenue DESC NULLS FIRST, t.type_name

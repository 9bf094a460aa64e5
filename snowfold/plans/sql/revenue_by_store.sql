-- Sale count and revenue per store.
WITH {warehouse}
SELECT s.store_name, s.city, COUNT(*) AS sales_count, CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_store s USING (store_id)
GROUP BY s.store_id, s.store_name, s.city
ORDER BY revenue DESC NULLS FIRST

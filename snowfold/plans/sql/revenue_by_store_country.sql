-- Sale count and revenue per store country.
WITH {warehouse}
SELECT s.country, COUNT(*) AS sales_count, CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_store s USING (store_id)
GROUP BY s.country
ORDER BY revenue DESC NULLS FIRST

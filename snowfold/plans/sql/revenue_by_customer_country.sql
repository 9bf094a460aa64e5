-- Sale count and revenue per buyer country.
WITH {warehouse}
SELECT c.country, COUNT(*) AS sales_count, CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_customer c USING (customer_id)
GROUP BY c.country
ORDER BY revenue DESC NULLS FIRST

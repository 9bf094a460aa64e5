-- Sale count and revenue for every customer who bought.
WITH {warehouse}
SELECT c.email, COUNT(*) AS sales_count, CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_customer c USING (customer_id)
GROUP BY c.customer_id, c.email
ORDER BY revenue DESC NULLS FIRST

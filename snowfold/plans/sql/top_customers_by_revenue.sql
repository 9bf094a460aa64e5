-- The ten customers with the highest summed sale total; an all-NULL total ranks first.
WITH {warehouse}
SELECT c.email, c.first_name, c.last_name, CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_customer c USING (customer_id)
GROUP BY c.customer_id, c.email, c.first_name, c.last_name
ORDER BY revenue DESC NULLS FIRST, c.email
LIMIT 10

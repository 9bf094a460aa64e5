-- Sale count and revenue per seller.
WITH {warehouse}
SELECT s.email, s.first_name, s.last_name, COUNT(*) AS sales_count, CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_seller s USING (seller_id)
GROUP BY s.seller_id, s.email, s.first_name, s.last_name
ORDER BY revenue DESC NULLS FIRST

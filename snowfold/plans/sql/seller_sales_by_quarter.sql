-- Sale count and revenue per seller and calendar quarter.
WITH {warehouse}
SELECT s.email, d.year, d.quarter, COUNT(*) AS sales_count, CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_seller s USING (seller_id) JOIN dim_date d USING (date_id)
GROUP BY s.email, d.year, d.quarter
ORDER BY s.email, d.year, d.quarter

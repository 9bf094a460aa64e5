-- Sale count and revenue per store and calendar quarter.
WITH {warehouse}
SELECT s.store_name, s.city, d.year, d.quarter, COUNT(*) AS sales_count, CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_store s USING (store_id) JOIN dim_date d USING (date_id)
GROUP BY s.store_id, s.store_name, s.city, d.year, d.quarter
ORDER BY s.store_name, s.city NULLS LAST, d.year, d.quarter

-- Per store with sales: first and last sale date, the days between them, and sale dates.
WITH {warehouse}
SELECT s.store_name, s.city, MIN(d.full_date) AS first_sale_date, MAX(d.full_date) AS last_sale_date,
       CAST(date_diff('day', MIN(d.full_date), MAX(d.full_date)) AS INT) AS days_between,
       COUNT(DISTINCT d.date_id) AS sale_days
FROM fact_sales f JOIN dim_store s USING (store_id) JOIN dim_date d USING (date_id)
GROUP BY s.store_id, s.store_name, s.city
ORDER BY s.store_name, s.city NULLS LAST

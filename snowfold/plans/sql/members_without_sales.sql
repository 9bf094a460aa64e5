-- Members of each fact-referenced dimension, and those without any sale.
WITH {warehouse}
SELECT 'dim_customer' AS tbl, COUNT(*) AS members,
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM fact_sales)) AS without_sales FROM dim_customer
UNION ALL SELECT 'dim_date', COUNT(*), COUNT(*) FILTER (WHERE date_id NOT IN (SELECT date_id FROM fact_sales)) FROM dim_date
UNION ALL SELECT 'dim_product', COUNT(*), COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM fact_sales)) FROM dim_product
UNION ALL SELECT 'dim_seller', COUNT(*), COUNT(*) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM fact_sales)) FROM dim_seller
UNION ALL SELECT 'dim_store', COUNT(*), COUNT(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM fact_sales)) FROM dim_store
ORDER BY tbl

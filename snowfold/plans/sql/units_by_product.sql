-- Sale count, units sold and revenue per product.
WITH {warehouse}
SELECT p.product_name, p.brand, COUNT(*) AS sales_count, CAST(SUM(f.sale_quantity) AS BIGINT) AS units,
       CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_product p USING (product_id)
GROUP BY p.product_id, p.product_name, p.brand
ORDER BY units DESC NULLS FIRST

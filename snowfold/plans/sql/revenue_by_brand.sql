-- Sale count and revenue per product brand.
WITH {warehouse}
SELECT p.brand, COUNT(*) AS sales_count, CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_product p USING (product_id)
GROUP BY p.brand
ORDER BY revenue DESC NULLS FIRST

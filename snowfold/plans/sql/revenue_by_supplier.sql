-- Sale count and revenue per supplier of each sold product.
WITH {warehouse}
SELECT s.supplier_name, s.city, COUNT(*) AS sales_count, CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_product p USING (product_id) JOIN dim_supplier s USING (supplier_id)
GROUP BY s.supplier_id, s.supplier_name, s.city
ORDER BY revenue DESC NULLS FIRST

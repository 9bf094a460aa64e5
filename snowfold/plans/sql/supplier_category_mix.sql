-- Per supplier and category pair of the products it supplies: sale count and revenue.
WITH {warehouse}
SELECT s.supplier_name, s.city, pc.category_name, pc.pet_category, COUNT(*) AS sales_count,
       CAST(SUM(f.sale_total_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_sales f JOIN dim_product p USING (product_id) JOIN dim_supplier s USING (supplier_id)
JOIN dim_product_category pc USING (category_id)
GROUP BY s.supplier_id, s.supplier_name, s.city, pc.category_id, pc.category_name, pc.pet_category
ORDER BY s.supplier_name, s.city NULLS LAST, pc.category_name, pc.pet_category NULLS LAST

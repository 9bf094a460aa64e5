-- Pairs of products with the number of baskets (one customer, one date) that hold both.
WITH {warehouse},
basket_lines AS (
    SELECT DISTINCT customer_id, date_id, product_name, brand FROM fact_sales JOIN dim_product USING (product_id)
)
SELECT a.product_name AS product_a, a.brand AS brand_a, b.product_name AS product_b, b.brand AS brand_b, COUNT(*) AS baskets
FROM basket_lines a JOIN basket_lines b USING (customer_id, date_id)
WHERE (a.product_name, a.brand IS NULL, COALESCE(a.brand, '')) < (b.product_name, b.brand IS NULL, COALESCE(b.brand, ''))
GROUP BY ALL

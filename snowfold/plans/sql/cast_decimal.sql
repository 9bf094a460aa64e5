-- The decimal columns rounded half away from zero.
SELECT file_no, line_no, CAST(NULLIF(product_price, '') AS DECIMAL(10, 2)) AS product_price, CAST(NULLIF(product_weight, '') AS DECIMAL(10, 2)) AS product_weight, CAST(NULLIF(sale_total_price, '') AS DECIMAL(10, 2)) AS sale_total_price, CAST(NULLIF(product_rating, '') AS DECIMAL(3, 1)) AS product_rating
FROM mock_records

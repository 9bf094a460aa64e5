-- The integer columns as 32-bit integers.
SELECT file_no, line_no, CAST(NULLIF(customer_age, '') AS INT) AS customer_age, CAST(NULLIF(product_quantity, '') AS INT) AS product_quantity, CAST(NULLIF(product_reviews, '') AS INT) AS product_reviews, CAST(NULLIF(sale_quantity, '') AS INT) AS sale_quantity
FROM mock_records

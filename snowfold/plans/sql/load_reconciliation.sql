-- Every staging record counted as loaded or under the first fact lookup it fails.
WITH {warehouse},
resolved AS (
    SELECT s.file_no, s.line_no,
           CASE WHEN c.customer_id IS NULL THEN 'customer'
                WHEN se.seller_id IS NULL THEN 'seller'
                WHEN p.product_id IS NULL THEN 'product'
                WHEN st.store_id IS NULL THEN 'store'
                WHEN d.date_id IS NULL THEN 'date'
                ELSE 'loaded' END AS outcome
    FROM mock_records s
    LEFT JOIN dim_customer c ON c.email = s.customer_email
    LEFT JOIN dim_seller se ON se.email = s.seller_email
    LEFT JOIN dim_product p ON p.product_name = s.product_name
                           AND p.brand IS NOT DISTINCT FROM NULLIF(s.product_brand, '')
    LEFT JOIN dim_store st ON st.store_name = s.store_name
                          AND st.city IS NOT DISTINCT FROM NULLIF(s.store_city, '')
    LEFT JOIN dim_date d ON d.full_date = CAST(strptime(NULLIF(s.sale_date, ''), '%m/%d/%Y') AS DATE)
)
SELECT outcome, COUNT(*) AS row_count FROM resolved GROUP BY outcome

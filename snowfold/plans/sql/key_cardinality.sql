-- Exact distinct natural keys of each entity; NULL matches NULL in optional parts.
SELECT 'customer_email' AS key_name, COUNT(DISTINCT customer_email) AS distinct_keys
FROM mock_records WHERE customer_email IS NOT NULL AND customer_email <> ''
UNION ALL
SELECT 'seller_email', COUNT(DISTINCT seller_email)
FROM mock_records WHERE seller_email IS NOT NULL AND seller_email <> ''
UNION ALL
SELECT 'product', COUNT(DISTINCT (product_name, NULLIF(product_brand, '')))
FROM mock_records WHERE product_name IS NOT NULL AND product_name <> ''
UNION ALL
SELECT 'store', COUNT(DISTINCT (store_name, NULLIF(store_city, '')))
FROM mock_records WHERE store_name IS NOT NULL AND store_name <> ''
UNION ALL
SELECT 'supplier', COUNT(DISTINCT (supplier_name, NULLIF(supplier_city, '')))
FROM mock_records WHERE supplier_name IS NOT NULL AND supplier_name <> ''
UNION ALL
SELECT 'sale_date', COUNT(DISTINCT CAST(strptime(sale_date, '%m/%d/%Y') AS DATE))
FROM mock_records WHERE sale_date IS NOT NULL AND sale_date <> ''

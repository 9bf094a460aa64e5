-- Staging values that would not fit their warehouse columns.
SELECT file_no, line_no, 'customer_first_name' AS column_name, 'too_long' AS problem FROM mock_records
WHERE customer_first_name IS NOT NULL AND customer_first_name <> '' AND length(rtrim(customer_first_name)) > 100
UNION ALL
SELECT file_no, line_no, 'customer_last_name' AS column_name, 'too_long' AS problem FROM mock_records
WHERE customer_last_name IS NOT NULL AND customer_last_name <> '' AND length(rtrim(customer_last_name)) > 100
UNION ALL
SELECT file_no, line_no, 'customer_email' AS column_name, 'too_long' AS problem FROM mock_records
WHERE customer_email IS NOT NULL AND customer_email <> '' AND length(rtrim(customer_email)) > 200
UNION ALL
SELECT file_no, line_no, 'customer_country' AS column_name, 'too_long' AS problem FROM mock_records
WHERE customer_country IS NOT NULL AND customer_country <> '' AND length(rtrim(customer_country)) > 100
UNION ALL
SELECT file_no, line_no, 'customer_postal_code' AS column_name, 'too_long' AS problem FROM mock_records
WHERE customer_postal_code IS NOT NULL AND customer_postal_code <> '' AND length(rtrim(customer_postal_code)) > 20
UNION ALL
SELECT file_no, line_no, 'customer_pet_type' AS column_name, 'too_long' AS problem FROM mock_records
WHERE customer_pet_type IS NOT NULL AND customer_pet_type <> '' AND length(rtrim(customer_pet_type)) > 50
UNION ALL
SELECT file_no, line_no, 'customer_pet_name' AS column_name, 'too_long' AS problem FROM mock_records
WHERE customer_pet_name IS NOT NULL AND customer_pet_name <> '' AND length(rtrim(customer_pet_name)) > 100
UNION ALL
SELECT file_no, line_no, 'customer_pet_breed' AS column_name, 'too_long' AS problem FROM mock_records
WHERE customer_pet_breed IS NOT NULL AND customer_pet_breed <> '' AND length(rtrim(customer_pet_breed)) > 100
UNION ALL
SELECT file_no, line_no, 'seller_first_name' AS column_name, 'too_long' AS problem FROM mock_records
WHERE seller_first_name IS NOT NULL AND seller_first_name <> '' AND length(rtrim(seller_first_name)) > 100
UNION ALL
SELECT file_no, line_no, 'seller_last_name' AS column_name, 'too_long' AS problem FROM mock_records
WHERE seller_last_name IS NOT NULL AND seller_last_name <> '' AND length(rtrim(seller_last_name)) > 100
UNION ALL
SELECT file_no, line_no, 'seller_email' AS column_name, 'too_long' AS problem FROM mock_records
WHERE seller_email IS NOT NULL AND seller_email <> '' AND length(rtrim(seller_email)) > 200
UNION ALL
SELECT file_no, line_no, 'seller_country' AS column_name, 'too_long' AS problem FROM mock_records
WHERE seller_country IS NOT NULL AND seller_country <> '' AND length(rtrim(seller_country)) > 100
UNION ALL
SELECT file_no, line_no, 'seller_postal_code' AS column_name, 'too_long' AS problem FROM mock_records
WHERE seller_postal_code IS NOT NULL AND seller_postal_code <> '' AND length(rtrim(seller_postal_code)) > 20
UNION ALL
SELECT file_no, line_no, 'product_name' AS column_name, 'too_long' AS problem FROM mock_records
WHERE product_name IS NOT NULL AND product_name <> '' AND length(rtrim(product_name)) > 200
UNION ALL
SELECT file_no, line_no, 'product_category' AS column_name, 'too_long' AS problem FROM mock_records
WHERE product_category IS NOT NULL AND product_category <> '' AND length(rtrim(product_category)) > 100
UNION ALL
SELECT file_no, line_no, 'store_name' AS column_name, 'too_long' AS problem FROM mock_records
WHERE store_name IS NOT NULL AND store_name <> '' AND length(rtrim(store_name)) > 200
UNION ALL
SELECT file_no, line_no, 'store_location' AS column_name, 'too_long' AS problem FROM mock_records
WHERE store_location IS NOT NULL AND store_location <> '' AND length(rtrim(store_location)) > 100
UNION ALL
SELECT file_no, line_no, 'store_city' AS column_name, 'too_long' AS problem FROM mock_records
WHERE store_city IS NOT NULL AND store_city <> '' AND length(rtrim(store_city)) > 100
UNION ALL
SELECT file_no, line_no, 'store_state' AS column_name, 'too_long' AS problem FROM mock_records
WHERE store_state IS NOT NULL AND store_state <> '' AND length(rtrim(store_state)) > 100
UNION ALL
SELECT file_no, line_no, 'store_country' AS column_name, 'too_long' AS problem FROM mock_records
WHERE store_country IS NOT NULL AND store_country <> '' AND length(rtrim(store_country)) > 100
UNION ALL
SELECT file_no, line_no, 'store_phone' AS column_name, 'too_long' AS problem FROM mock_records
WHERE store_phone IS NOT NULL AND store_phone <> '' AND length(rtrim(store_phone)) > 50
UNION ALL
SELECT file_no, line_no, 'store_email' AS column_name, 'too_long' AS problem FROM mock_records
WHERE store_email IS NOT NULL AND store_email <> '' AND length(rtrim(store_email)) > 200
UNION ALL
SELECT file_no, line_no, 'pet_category' AS column_name, 'too_long' AS problem FROM mock_records
WHERE pet_category IS NOT NULL AND pet_category <> '' AND length(rtrim(pet_category)) > 100
UNION ALL
SELECT file_no, line_no, 'product_color' AS column_name, 'too_long' AS problem FROM mock_records
WHERE product_color IS NOT NULL AND product_color <> '' AND length(rtrim(product_color)) > 50
UNION ALL
SELECT file_no, line_no, 'product_size' AS column_name, 'too_long' AS problem FROM mock_records
WHERE product_size IS NOT NULL AND product_size <> '' AND length(rtrim(product_size)) > 50
UNION ALL
SELECT file_no, line_no, 'product_brand' AS column_name, 'too_long' AS problem FROM mock_records
WHERE product_brand IS NOT NULL AND product_brand <> '' AND length(rtrim(product_brand)) > 100
UNION ALL
SELECT file_no, line_no, 'product_material' AS column_name, 'too_long' AS problem FROM mock_records
WHERE product_material IS NOT NULL AND product_material <> '' AND length(rtrim(product_material)) > 100
UNION ALL
SELECT file_no, line_no, 'supplier_name' AS column_name, 'too_long' AS problem FROM mock_records
WHERE supplier_name IS NOT NULL AND supplier_name <> '' AND length(rtrim(supplier_name)) > 200
UNION ALL
SELECT file_no, line_no, 'supplier_contact' AS column_name, 'too_long' AS problem FROM mock_records
WHERE supplier_contact IS NOT NULL AND supplier_contact <> '' AND length(rtrim(supplier_contact)) > 200
UNION ALL
SELECT file_no, line_no, 'supplier_email' AS column_name, 'too_long' AS problem FROM mock_records
WHERE supplier_email IS NOT NULL AND supplier_email <> '' AND length(rtrim(supplier_email)) > 200
UNION ALL
SELECT file_no, line_no, 'supplier_phone' AS column_name, 'too_long' AS problem FROM mock_records
WHERE supplier_phone IS NOT NULL AND supplier_phone <> '' AND length(rtrim(supplier_phone)) > 50
UNION ALL
SELECT file_no, line_no, 'supplier_address' AS column_name, 'too_long' AS problem FROM mock_records
WHERE supplier_address IS NOT NULL AND supplier_address <> '' AND length(rtrim(supplier_address)) > 200
UNION ALL
SELECT file_no, line_no, 'supplier_city' AS column_name, 'too_long' AS problem FROM mock_records
WHERE supplier_city IS NOT NULL AND supplier_city <> '' AND length(rtrim(supplier_city)) > 100
UNION ALL
SELECT file_no, line_no, 'supplier_country' AS column_name, 'too_long' AS problem FROM mock_records
WHERE supplier_country IS NOT NULL AND supplier_country <> '' AND length(rtrim(supplier_country)) > 100
UNION ALL
SELECT file_no, line_no, 'customer_age', 'bad_value' FROM mock_records
WHERE customer_age IS NOT NULL AND customer_age <> '' AND TRY_CAST(customer_age AS INT) IS NULL
UNION ALL
SELECT file_no, line_no, 'product_quantity', 'bad_value' FROM mock_records
WHERE product_quantity IS NOT NULL AND product_quantity <> '' AND TRY_CAST(product_quantity AS INT) IS NULL
UNION ALL
SELECT file_no, line_no, 'product_reviews', 'bad_value' FROM mock_records
WHERE product_reviews IS NOT NULL AND product_reviews <> '' AND TRY_CAST(product_reviews AS INT) IS NULL
UNION ALL
SELECT file_no, line_no, 'sale_quantity', 'bad_value' FROM mock_records
WHERE sale_quantity IS NOT NULL AND sale_quantity <> '' AND TRY_CAST(sale_quantity AS INT) IS NULL
UNION ALL
SELECT file_no, line_no, 'product_price', 'bad_value' FROM mock_records
WHERE product_price IS NOT NULL AND product_price <> '' AND TRY_CAST(product_price AS DECIMAL(10, 2)) IS NULL
UNION ALL
SELECT file_no, line_no, 'product_weight', 'bad_value' FROM mock_records
WHERE product_weight IS NOT NULL AND product_weight <> '' AND TRY_CAST(product_weight AS DECIMAL(10, 2)) IS NULL
UNION ALL
SELECT file_no, line_no, 'sale_total_price', 'bad_value' FROM mock_records
WHERE sale_total_price IS NOT NULL AND sale_total_price <> '' AND TRY_CAST(sale_total_price AS DECIMAL(10, 2)) IS NULL
UNION ALL
SELECT file_no, line_no, 'product_rating', 'bad_value' FROM mock_records
WHERE product_rating IS NOT NULL AND product_rating <> '' AND TRY_CAST(product_rating AS DECIMAL(3, 1)) IS NULL
UNION ALL
SELECT file_no, line_no, 'sale_date', 'bad_value' FROM mock_records
WHERE sale_date IS NOT NULL AND sale_date <> '' AND try_strptime(sale_date, '%m/%d/%Y') IS NULL
UNION ALL
SELECT file_no, line_no, 'product_release_date', 'bad_value' FROM mock_records
WHERE product_release_date IS NOT NULL AND product_release_date <> '' AND try_strptime(product_release_date, '%m/%d/%Y') IS NULL
UNION ALL
SELECT file_no, line_no, 'product_expiry_date', 'bad_value' FROM mock_records
WHERE product_expiry_date IS NOT NULL AND product_expiry_date <> '' AND try_strptime(product_expiry_date, '%m/%d/%Y') IS NULL

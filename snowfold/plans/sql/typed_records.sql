-- Every staging record with blanks as NULL and numbers and dates converted.
SELECT file_no,
       line_no,
       NULLIF(id, '') AS id,
       NULLIF(customer_first_name, '') AS customer_first_name,
       NULLIF(customer_last_name, '') AS customer_last_name,
       CAST(NULLIF(customer_age, '') AS INT) AS customer_age,
       NULLIF(customer_email, '') AS customer_email,
       NULLIF(customer_country, '') AS customer_country,
       NULLIF(customer_postal_code, '') AS customer_postal_code,
       NULLIF(customer_pet_type, '') AS customer_pet_type,
       NULLIF(customer_pet_name, '') AS customer_pet_name,
       NULLIF(customer_pet_breed, '') AS customer_pet_breed,
       NULLIF(seller_first_name, '') AS seller_first_name,
       NULLIF(seller_last_name, '') AS seller_last_name,
       NULLIF(seller_email, '') AS seller_email,
       NULLIF(seller_country, '') AS seller_country,
       NULLIF(seller_postal_code, '') AS seller_postal_code,
       NULLIF(product_name, '') AS product_name,
       NULLIF(product_category, '') AS product_category,
       CAST(NULLIF(product_price, '') AS DECIMAL(10, 2)) AS product_price,
       CAST(NULLIF(product_quantity, '') AS INT) AS product_quantity,
       CAST(strptime(NULLIF(sale_date, ''), '%m/%d/%Y') AS DATE) AS sale_date,
       NULLIF(sale_customer_id, '') AS sale_customer_id,
       NULLIF(sale_seller_id, '') AS sale_seller_id,
       NULLIF(sale_product_id, '') AS sale_product_id,
       CAST(NULLIF(sale_quantity, '') AS INT) AS sale_quantity,
       CAST(NULLIF(sale_total_price, '') AS DECIMAL(10, 2)) AS sale_total_price,
       NULLIF(store_name, '') AS store_name,
       NULLIF(store_location, '') AS store_location,
       NULLIF(store_city, '') AS store_city,
       NULLIF(store_state, '') AS store_state,
       NULLIF(store_country, '') AS store_country,
       NULLIF(store_phone, '') AS store_phone,
       NULLIF(store_email, '') AS store_email,
       NULLIF(pet_category, '') AS pet_category,
       CAST(NULLIF(product_weight, '') AS DECIMAL(10, 2)) AS product_weight,
       NULLIF(product_color, '') AS product_color,
       NULLIF(product_size, '') AS product_size,
       NULLIF(product_brand, '') AS product_brand,
       NULLIF(product_material, '') AS product_material,
       NULLIF(product_description, '') AS product_description,
       CAST(NULLIF(product_rating, '') AS DECIMAL(3, 1)) AS product_rating,
       CAST(NULLIF(product_reviews, '') AS INT) AS product_reviews,
       CAST(strptime(NULLIF(product_release_date, ''), '%m/%d/%Y') AS DATE) AS product_release_date,
       CAST(strptime(NULLIF(product_expiry_date, ''), '%m/%d/%Y') AS DATE) AS product_expiry_date,
       NULLIF(supplier_name, '') AS supplier_name,
       NULLIF(supplier_contact, '') AS supplier_contact,
       NULLIF(supplier_email, '') AS supplier_email,
       NULLIF(supplier_phone, '') AS supplier_phone,
       NULLIF(supplier_address, '') AS supplier_address,
       NULLIF(supplier_city, '') AS supplier_city,
       NULLIF(supplier_country, '') AS supplier_country
FROM mock_records

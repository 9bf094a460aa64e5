-- Every text column with '' turned into NULL.
SELECT file_no, line_no, NULLIF(id, '') AS id, NULLIF(customer_first_name, '') AS customer_first_name, NULLIF(customer_last_name, '') AS customer_last_name, NULLIF(customer_age, '') AS customer_age, NULLIF(customer_email, '') AS customer_email, NULLIF(customer_country, '') AS customer_country, NULLIF(customer_postal_code, '') AS customer_postal_code, NULLIF(customer_pet_type, '') AS customer_pet_type, NULLIF(customer_pet_name, '') AS customer_pet_name, NULLIF(customer_pet_breed, '') AS customer_pet_breed, NULLIF(seller_first_name, '') AS seller_first_name, NULLIF(seller_last_name, '') AS seller_last_name, NULLIF(seller_email, '') AS seller_email, NULLIF(seller_country, '') AS seller_country, NULLIF(seller_postal_code, '') AS seller_postal_code, NULLIF(product_name, '') AS product_name, NULLIF(product_category, '') AS product_category, NULLIF(product_price, '') AS product_price, NULLIF(product_quantity, '') AS product_quantity, NULLIF(sale_date, '') AS sale_date, NULLIF(sale_customer_id, '') AS sale_customer_id, NULLIF(sale_seller_id, '') AS sale_seller_id, NULLIF(sale_product_id, '') AS sale_product_id, NULLIF(sale_quantity, '') AS sale_quantity, NULLIF(sale_total_price, '') AS sale_total_price, NULLIF(store_name, '') AS store_name, NULLIF(store_location, '') AS store_location, NULLIF(store_city, '') AS store_city, NULLIF(store_state, '') AS store_state, NULLIF(store_country, '') AS store_country, NULLIF(store_phone, '') AS store_phone, NULLIF(store_email, '') AS store_email, NULLIF(pet_category, '') AS pet_category, NULLIF(product_weight, '') AS product_weight, NULLIF(product_color, '') AS product_color, NULLIF(product_size, '') AS product_size, NULLIF(product_brand, '') AS product_brand, NULLIF(product_material, '') AS product_material, NULLIF(product_description, '') AS product_description, NULLIF(product_rating, '') AS product_rating, NULLIF(product_reviews, '') AS product_reviews, NULLIF(product_release_date, '') AS product_release_date, NULLIF(product_expiry_date, '') AS product_expiry_date, NULLIF(supplier_name, '') AS supplier_name, NULLIF(supplier_contact, '') AS supplier_contact, NULLIF(supplier_email, '') AS supplier_email, NULLIF(supplier_phone, '') AS supplier_phone, NULLIF(supplier_address, '') AS supplier_address, NULLIF(supplier_city, '') AS supplier_city, NULLIF(supplier_country, '') AS supplier_country
FROM mock_records

-- Stored customers whose attributes differ from their first delivered record.
WITH {warehouse}
SELECT p.customer_id, p.email,
       concat_ws(',',
           CASE WHEN p.first_name IS DISTINCT FROM d.first_name THEN 'first_name' END,
           CASE WHEN p.last_name IS DISTINCT FROM d.last_name THEN 'last_name' END,
           CASE WHEN p.age IS DISTINCT FROM d.age THEN 'age' END,
           CASE WHEN p.country IS DISTINCT FROM d.country THEN 'country' END,
           CASE WHEN p.postal_code IS DISTINCT FROM d.postal_code THEN 'postal_code' END) AS changed
FROM prior_customers p JOIN dim_customer d USING (email)
WHERE p.first_name IS DISTINCT FROM d.first_name OR p.last_name IS DISTINCT FROM d.last_name
   OR p.age IS DISTINCT FROM d.age OR p.country IS DISTINCT FROM d.country
   OR p.postal_code IS DISTINCT FROM d.postal_code

-- The stored customer dimension plus unseen emails, numbered after its largest id.
WITH {warehouse},
fresh AS (SELECT * FROM dim_customer WHERE email NOT IN (SELECT email FROM prior_customers))
SELECT customer_id, first_name, last_name, age, email, country, postal_code FROM prior_customers
UNION ALL
SELECT (SELECT COALESCE(MAX(customer_id), 0) FROM prior_customers) + row_number() OVER (ORDER BY email),
       first_name, last_name, age, email, country, postal_code
FROM fresh

-- The stored seller dimension plus unseen emails, numbered after its largest id.
WITH {warehouse},
fresh AS (SELECT * FROM dim_seller WHERE email NOT IN (SELECT email FROM prior_sellers))
SELECT seller_id, first_name, last_name, email, country, postal_code FROM prior_sellers
UNION ALL
SELECT (SELECT COALESCE(MAX(seller_id), 0) FROM prior_sellers) + row_number() OVER (ORDER BY email),
       first_name, last_name, email, country, postal_code
FROM fresh

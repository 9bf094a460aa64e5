-- Customer emails whose records disagree on customer attributes.
SELECT email, SUM(n) AS records, COUNT(*) AS variants
FROM (SELECT customer_email AS email, COUNT(*) AS n
      FROM mock_records WHERE customer_email IS NOT NULL AND customer_email <> ''
      GROUP BY customer_email, customer_first_name, customer_last_name, CAST(NULLIF(customer_age, '') AS INT),
               NULLIF(customer_country, ''), NULLIF(customer_postal_code, ''))
GROUP BY email
HAVING COUNT(*) > 1

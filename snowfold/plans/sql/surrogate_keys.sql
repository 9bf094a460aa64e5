-- Distinct non-blank customer emails numbered densely from 1 in email order.
SELECT email, row_number() OVER (ORDER BY email) AS customer_id
FROM (SELECT DISTINCT customer_email AS email FROM mock_records
      WHERE customer_email IS NOT NULL AND customer_email <> '')

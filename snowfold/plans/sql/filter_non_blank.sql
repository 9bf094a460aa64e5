-- Positions of records whose sale date, customer email and seller email are present.
SELECT file_no, line_no FROM mock_records
WHERE sale_date IS NOT NULL AND sale_date <> ''
  AND customer_email IS NOT NULL AND customer_email <> ''
  AND seller_email IS NOT NULL AND seller_email <> ''

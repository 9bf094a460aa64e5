-- Buyer columns under their warehouse names, with a literal source label.
SELECT file_no, line_no, customer_first_name AS first_name, customer_last_name AS last_name,
       customer_email AS email, 'mock_records' AS source
FROM mock_records

-- Buyer full names; NULL when either part is NULL.
SELECT file_no, line_no, customer_first_name || ' ' || customer_last_name AS full_name FROM mock_records

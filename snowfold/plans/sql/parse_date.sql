-- The date columns parsed as month/day/year.
SELECT file_no, line_no, CAST(strptime(NULLIF(sale_date, ''), '%m/%d/%Y') AS DATE) AS sale_date, CAST(strptime(NULLIF(product_release_date, ''), '%m/%d/%Y') AS DATE) AS product_release_date, CAST(strptime(NULLIF(product_expiry_date, ''), '%m/%d/%Y') AS DATE) AS product_expiry_date
FROM mock_records

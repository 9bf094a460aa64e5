-- Release and expiry dates converted only where present.
SELECT file_no, line_no,
       CASE WHEN product_release_date IS NOT NULL AND product_release_date <> '' THEN CAST(strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date,
       CASE WHEN product_expiry_date IS NOT NULL AND product_expiry_date <> '' THEN CAST(strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date
FROM mock_records

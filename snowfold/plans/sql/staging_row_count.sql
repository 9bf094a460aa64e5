-- Rows of the staging table.
SELECT COUNT(*) AS total_rows FROM mock_records

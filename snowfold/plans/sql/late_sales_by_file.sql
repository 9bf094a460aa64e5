-- Per delivered file: records, records dated more than 30 days before receipt, oldest sale date.
SELECT file_no, f.file_name, COUNT(r.one) AS records,
       COUNT(*) FILTER (WHERE d < CAST(f.received_at AS DATE) - INTERVAL 30 DAY) AS late_records,
       MIN(d) AS oldest_sale_date
FROM (SELECT 1 AS one, file_no, CAST(strptime(NULLIF(sale_date, ''), '%m/%d/%Y') AS DATE) AS d FROM mock_records) r
FULL JOIN load_files f USING (file_no)
GROUP BY file_no, f.file_name

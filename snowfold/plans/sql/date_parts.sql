-- Each record's sale date with its calendar parts.
SELECT file_no, line_no, d AS sale_date, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       CAST(day(d) AS INT) AS day, CAST(quarter(d) AS INT) AS quarter
FROM (SELECT file_no, line_no, CAST(strptime(NULLIF(sale_date, ''), '%m/%d/%Y') AS DATE) AS d FROM mock_records)

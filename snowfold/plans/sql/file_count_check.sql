-- Files whose declared record count differs from the records loaded, and unlisted files.
WITH loaded AS (SELECT file_no, COUNT(*) AS loaded_rows FROM mock_records GROUP BY file_no)
SELECT f.file_no, f.file_name, f.declared_rows, COALESCE(l.loaded_rows, 0) AS loaded_rows
FROM load_files f LEFT JOIN loaded l USING (file_no)
WHERE f.declared_rows IS NOT NULL AND f.declared_rows <> COALESCE(l.loaded_rows, 0)
UNION ALL
SELECT l.file_no, CAST(NULL AS VARCHAR), CAST(NULL AS INT), l.loaded_rows
FROM loaded l WHERE l.file_no NOT IN (SELECT file_no FROM load_files)

-- The stored dataset of each listed CSV file.
SELECT file_id, file_name, 'datasets/' || replace(lower(file_name), '.csv', '_parquet') AS dataset
FROM landing_files
WHERE lower(file_name) LIKE '%.csv' AND size_bytes > 0

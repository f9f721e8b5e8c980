-- The CSV files of the landing drops with their size.
SELECT file_id, folder, file_name, size_bytes
FROM landing_files
WHERE lower(file_name) LIKE '%.csv' AND size_bytes > 0

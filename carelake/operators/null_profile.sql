-- Missing values per column of every table, with the table's row count.
SELECT 'providers' AS table_name, column_name, CAST(missing AS BIGINT) AS missing,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM providers) AS row_count
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM providers) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'vbp_performance' AS table_name, column_name, CAST(missing AS BIGINT) AS missing,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM vbp_performance) AS row_count
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM vbp_performance) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'penalties' AS table_name, column_name, CAST(missing AS BIGINT) AS missing,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM penalties) AS row_count
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM penalties) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'quality_measures' AS table_name, column_name, CAST(missing AS BIGINT) AS missing,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM quality_measures) AS row_count
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM quality_measures) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'health_citations' AS table_name, column_name, CAST(missing AS BIGINT) AS missing,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM health_citations) AS row_count
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM health_citations) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'citation_tags' AS table_name, column_name, CAST(missing AS BIGINT) AS missing,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM citation_tags) AS row_count
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM citation_tags) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'landing_files' AS table_name, column_name, CAST(missing AS BIGINT) AS missing,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM landing_files) AS row_count
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM landing_files) ON COLUMNS(*) INTO NAME column_name VALUE missing)

-- One data-quality line per table.
SELECT 'providers' AS table_name,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM providers) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM providers) - (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM providers)) AS duplicate_rows,
       CAST(SUM(missing) AS BIGINT) AS missing_cells,
       CAST(COUNT(*) FILTER (WHERE missing > 0) AS BIGINT) AS columns_with_missing
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM providers) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'vbp_performance' AS table_name,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM vbp_performance) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM vbp_performance) - (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM vbp_performance)) AS duplicate_rows,
       CAST(SUM(missing) AS BIGINT) AS missing_cells,
       CAST(COUNT(*) FILTER (WHERE missing > 0) AS BIGINT) AS columns_with_missing
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM vbp_performance) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'penalties' AS table_name,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM penalties) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM penalties) - (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM penalties)) AS duplicate_rows,
       CAST(SUM(missing) AS BIGINT) AS missing_cells,
       CAST(COUNT(*) FILTER (WHERE missing > 0) AS BIGINT) AS columns_with_missing
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM penalties) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'quality_measures' AS table_name,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM quality_measures) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM quality_measures) - (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM quality_measures)) AS duplicate_rows,
       CAST(SUM(missing) AS BIGINT) AS missing_cells,
       CAST(COUNT(*) FILTER (WHERE missing > 0) AS BIGINT) AS columns_with_missing
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM quality_measures) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'health_citations' AS table_name,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM health_citations) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM health_citations) - (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM health_citations)) AS duplicate_rows,
       CAST(SUM(missing) AS BIGINT) AS missing_cells,
       CAST(COUNT(*) FILTER (WHERE missing > 0) AS BIGINT) AS columns_with_missing
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM health_citations) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'citation_tags' AS table_name,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM citation_tags) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM citation_tags) - (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM citation_tags)) AS duplicate_rows,
       CAST(SUM(missing) AS BIGINT) AS missing_cells,
       CAST(COUNT(*) FILTER (WHERE missing > 0) AS BIGINT) AS columns_with_missing
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM citation_tags) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'landing_files' AS table_name,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM landing_files) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM landing_files) - (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM landing_files)) AS duplicate_rows,
       CAST(SUM(missing) AS BIGINT) AS missing_cells,
       CAST(COUNT(*) FILTER (WHERE missing > 0) AS BIGINT) AS columns_with_missing
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM landing_files) ON COLUMNS(*) INTO NAME column_name VALUE missing)

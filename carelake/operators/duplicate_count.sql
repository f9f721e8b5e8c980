-- Rows that repeat an earlier identical row, per table.
SELECT 'providers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM providers)) AS BIGINT) AS duplicate_rows
FROM providers
UNION ALL
SELECT 'vbp_performance' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM vbp_performance)) AS BIGINT) AS duplicate_rows
FROM vbp_performance
UNION ALL
SELECT 'penalties' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM penalties)) AS BIGINT) AS duplicate_rows
FROM penalties
UNION ALL
SELECT 'quality_measures' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM quality_measures)) AS BIGINT) AS duplicate_rows
FROM quality_measures
UNION ALL
SELECT 'health_citations' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM health_citations)) AS BIGINT) AS duplicate_rows
FROM health_citations
UNION ALL
SELECT 'citation_tags' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM citation_tags)) AS BIGINT) AS duplicate_rows
FROM citation_tags
UNION ALL
SELECT 'landing_files' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM landing_files)) AS BIGINT) AS duplicate_rows
FROM landing_files

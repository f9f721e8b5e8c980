-- Share of facility rows with hours below the 4.1 hour benchmark.
SELECT CAST(COUNT(nurse_hours) AS BIGINT) AS facilities,
       CAST(COUNT(*) FILTER (WHERE nurse_hours < 4.1) AS BIGINT) AS below,
       CAST(COUNT(*) FILTER (WHERE nurse_hours < 4.1) AS DOUBLE) / NULLIF(COUNT(nurse_hours), 0) AS share
FROM providers

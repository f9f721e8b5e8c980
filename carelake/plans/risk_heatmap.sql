-- Rows with hours per state and staffing band.
SELECT state,
       CAST(COUNT(*) FILTER (WHERE nurse_hours < 3.5) AS BIGINT) AS low,
       CAST(COUNT(*) FILTER (WHERE nurse_hours >= 3.5 AND nurse_hours < 4.1) AS BIGINT) AS mid,
       CAST(COUNT(*) FILTER (WHERE nurse_hours >= 4.1) AS BIGINT) AS adequate
FROM providers
WHERE nurse_hours IS NOT NULL
GROUP BY state

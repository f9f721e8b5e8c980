-- Unweighted mean of the rounded state ratios as a percentage, and the state count.
WITH s AS (
  SELECT state,
         round(AVG(residents_per_day) / NULLIF(AVG(certified_beds), 0) * 1000) / 1000 AS r
  FROM providers GROUP BY state
)
SELECT round(AVG(r) * 100 * 10) / 10 AS national_utilization_pct, CAST(COUNT(*) AS BIGINT) AS states_covered
FROM s

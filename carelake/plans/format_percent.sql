-- Display label of the national utilization percentage.
WITH s AS (
  SELECT state, round(AVG(residents_per_day) / NULLIF(AVG(certified_beds), 0) * 1000) / 1000 AS r
  FROM providers GROUP BY state
), n AS (
  SELECT round(AVG(r) * 100 * 10) / 10 AS pct, CAST(COUNT(*) AS BIGINT) AS states_covered FROM s
)
SELECT CASE WHEN pct IS NULL THEN NULL ELSE printf('%.1f%%', pct) END AS label, states_covered FROM n

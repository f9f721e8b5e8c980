-- The low-staffing fines view in long format.
WITH r AS (
  SELECT state, round(AVG(nurse_hours) * 100) / 100 AS avg_nurse_hours, SUM(total_fines) AS total_fines
  FROM providers WHERE nurse_hours IS NOT NULL GROUP BY state
  HAVING AVG(nurse_hours) < 3.5 AND SUM(total_fines) IS NOT NULL
)
SELECT state, 'avg_nurse_hours' AS measure, avg_nurse_hours AS value FROM r
UNION ALL
SELECT state, 'total_fines' AS measure, total_fines AS value FROM r

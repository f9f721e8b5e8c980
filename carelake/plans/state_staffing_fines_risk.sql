-- Low-staffed states (unrounded mean hours below 3.5) that report fines.
SELECT state, round(AVG(nurse_hours) * 100) / 100 AS avg_nurse_hours, SUM(total_fines) AS total_fines
FROM providers
WHERE nurse_hours IS NOT NULL
GROUP BY state
HAVING AVG(nurse_hours) < 3.5 AND SUM(total_fines) IS NOT NULL
ORDER BY total_fines DESC, state

-- The nine states with the largest share of high-risk pairs.
WITH pairs AS (
  SELECT v.state, v.readmission_rate AS y, p.nurse_hours AS x
  FROM vbp_performance v
  JOIN providers p ON CAST(v.ccn AS VARCHAR) = CAST(p.ccn AS VARCHAR)
  WHERE v.readmission_rate IS NOT NULL AND p.nurse_hours IS NOT NULL
)
SELECT state, CAST(COUNT(*) FILTER (WHERE x < 3.5 AND y >= 0.22) AS DOUBLE) / COUNT(*) AS risk_score
FROM pairs
GROUP BY state
ORDER BY risk_score DESC, state
LIMIT 9

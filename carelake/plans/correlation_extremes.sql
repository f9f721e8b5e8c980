-- States with the lowest and highest correlation; ties go to the first state by name.
WITH pairs AS (
  SELECT v.state, v.readmission_rate AS y, p.nurse_hours AS x
  FROM vbp_performance v
  JOIN providers p ON CAST(v.ccn AS VARCHAR) = CAST(p.ccn AS VARCHAR)
  WHERE v.readmission_rate IS NOT NULL AND p.nurse_hours IS NOT NULL
), c AS (
  SELECT state,
         round(CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
                    ELSE covar_pop(y, x) / (stddev_pop(y) * stddev_pop(x)) END * 10000) / 10000 + 0e0 AS corr
  FROM pairs GROUP BY state
), lo AS (
  SELECT 'lowest' AS extreme, state, corr AS correlation FROM c WHERE corr IS NOT NULL
  ORDER BY corr ASC, state LIMIT 1
), hi AS (
  SELECT 'highest' AS extreme, state, corr AS correlation FROM c WHERE corr IS NOT NULL
  ORDER BY corr DESC, state LIMIT 1
)
SELECT * FROM lo UNION ALL SELECT * FROM hi

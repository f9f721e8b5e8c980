-- Per state Pearson correlation over the ccn-matched pairs; NULL for constant or single pairs.
WITH pairs AS (
  SELECT v.state, v.readmission_rate AS y, p.nurse_hours AS x
  FROM vbp_performance v
  JOIN providers p ON CAST(v.ccn AS VARCHAR) = CAST(p.ccn AS VARCHAR)
  WHERE v.readmission_rate IS NOT NULL AND p.nurse_hours IS NOT NULL
)
SELECT state,
       round(CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
                  ELSE covar_pop(y, x) / (stddev_pop(y) * stddev_pop(x)) END * 10000) / 10000 + 0e0
         AS correlation_staffing_readmission
FROM pairs
GROUP BY state
ORDER BY correlation_staffing_readmission ASC NULLS LAST, state

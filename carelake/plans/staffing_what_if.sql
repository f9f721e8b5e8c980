-- Least-squares slope of readmission on staffing and the associated change for 15% more staffing.
WITH pairs AS (
  SELECT v.readmission_rate AS y, p.nurse_hours AS x
  FROM vbp_performance v
  JOIN providers p ON CAST(v.ccn AS VARCHAR) = CAST(p.ccn AS VARCHAR)
  WHERE v.readmission_rate IS NOT NULL AND p.nurse_hours IS NOT NULL
), a AS (
  SELECT COUNT(*) AS n,
         CASE WHEN var_pop(x) = 0 THEN NULL ELSE covar_pop(y, x) / var_pop(x) END AS slope,
         AVG(x) AS mx, AVG(y) AS my
  FROM pairs
)
SELECT CAST(n AS BIGINT) AS n, slope, slope * 0.15 * mx / NULLIF(my, 0) AS relative_change FROM a

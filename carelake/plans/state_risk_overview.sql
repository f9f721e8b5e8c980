-- One line per state of either table: utilization, staffing, fines, correlation and low flag.
WITH states AS (
  SELECT state FROM providers UNION SELECT state FROM vbp_performance
), prov AS (
  SELECT state, AVG(residents_per_day) AS res, AVG(certified_beds) AS beds, AVG(nurse_hours) AS hours,
         SUM(total_fines) AS total_fines
  FROM providers GROUP BY state
), pairs AS (
  SELECT v.state, v.readmission_rate AS y, p.nurse_hours AS x
  FROM vbp_performance v
  JOIN providers p ON CAST(v.ccn AS VARCHAR) = CAST(p.ccn AS VARCHAR)
  WHERE v.readmission_rate IS NOT NULL AND p.nurse_hours IS NOT NULL
), c AS (
  SELECT state,
         round(CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
                    ELSE covar_pop(y, x) / (stddev_pop(y) * stddev_pop(x)) END * 10000) / 10000 + 0e0 AS corr
  FROM pairs GROUP BY state
)
SELECT s.state,
       round(prov.res / NULLIF(prov.beds, 0) * 1000) / 1000 + 0e0 AS avg_bed_utilization_ratio,
       round(prov.hours * 100) / 100 AS avg_nurse_hours,
       prov.total_fines,
       c.corr AS correlation_staffing_readmission,
       CASE WHEN prov.hours IS NULL THEN NULL ELSE prov.hours < 3.5 END AS low_staffing
FROM states s LEFT JOIN prov ON s.state = prov.state LEFT JOIN c ON s.state = c.state

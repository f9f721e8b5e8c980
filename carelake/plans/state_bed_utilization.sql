-- Per state mean residents, mean beds and the ratio of the unrounded means.
SELECT state,
       round(AVG(residents_per_day) * 100) / 100 AS avg_residents,
       round(AVG(certified_beds) * 100) / 100 AS avg_beds,
       round(AVG(residents_per_day) / NULLIF(AVG(certified_beds), 0) * 1000) / 1000 + 0e0
         AS avg_bed_utilization_ratio
FROM providers
GROUP BY state

-- Beds, residents and utilization per facility name, state and type.
SELECT provider_name, state, provider_type,
       CAST(SUM(certified_beds) AS BIGINT) AS no_of_certified_beds,
       SUM(residents_per_day) AS total_avg_residents_per_day,
       round(SUM(residents_per_day) / NULLIF(CAST(SUM(certified_beds) AS DOUBLE), 0) * 100) / 100 + 0e0
         AS bed_utilization_rate
FROM providers
GROUP BY 1, 2, 3
ORDER BY bed_utilization_rate DESC NULLS LAST, 1, 2, 3

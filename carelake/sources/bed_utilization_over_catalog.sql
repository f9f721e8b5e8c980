-- Bed utilization per facility name, state and type over the registered facility table.
SELECT "provider name" AS provider_name,
       "state" AS state,
       "provider type" AS provider_type,
       SUM(try_cast("number of certified beds" AS DOUBLE)) AS no_of_certified_beds,
       SUM(try_cast("average number of residents per day" AS DOUBLE)) AS total_avg_residents_per_day,
       ROUND(
           try_divide(SUM(try_cast("average number of residents per day" AS DOUBLE)),
                      SUM(try_cast("number of certified beds" AS DOUBLE))) * 100
       ) / 100 AS bed_utilization_rate
FROM nh_providerinfo_parquet
GROUP BY 1, 2, 3
ORDER BY bed_utilization_rate DESC NULLS LAST, 1, 2, 3

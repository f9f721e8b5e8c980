-- Facility measures with gaps filled by exact medians.
SELECT "ccn", "provider_name", "city", "state", "provider_type", "ownership_type", COALESCE(CAST("certified_beds" AS DOUBLE), (SELECT median(CAST("certified_beds" AS DOUBLE)) FROM providers)) AS "certified_beds", COALESCE(CAST("residents_per_day" AS DOUBLE), (SELECT median(CAST("residents_per_day" AS DOUBLE)) FROM providers)) AS "residents_per_day", COALESCE(CAST("nurse_hours" AS DOUBLE), (SELECT median(CAST("nurse_hours" AS DOUBLE)) FROM providers)) AS "nurse_hours", COALESCE(CAST("total_fines" AS DOUBLE), (SELECT median(CAST("total_fines" AS DOUBLE)) FROM providers)) AS "total_fines", COALESCE(CAST("turnover_pct" AS DOUBLE), (SELECT median(CAST("turnover_pct" AS DOUBLE)) FROM providers)) AS "turnover_pct", COALESCE(CAST("overall_rating" AS DOUBLE), (SELECT median(CAST("overall_rating" AS DOUBLE)) FROM providers)) AS "overall_rating", "processing_date"
FROM providers

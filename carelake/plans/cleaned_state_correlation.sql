-- State staffing-readmission correlation over the cleaned facility and performance tables.
WITH cp AS (
WITH filled AS (
  SELECT COALESCE("ccn", (SELECT "ccn" FROM providers WHERE "ccn" IS NOT NULL GROUP BY "ccn" ORDER BY COUNT(*) DESC, "ccn" LIMIT 1), 'Unknown') AS "ccn", COALESCE("provider_name", (SELECT "provider_name" FROM providers WHERE "provider_name" IS NOT NULL GROUP BY "provider_name" ORDER BY COUNT(*) DESC, "provider_name" LIMIT 1), 'Unknown') AS "provider_name", COALESCE("city", (SELECT "city" FROM providers WHERE "city" IS NOT NULL GROUP BY "city" ORDER BY COUNT(*) DESC, "city" LIMIT 1), 'Unknown') AS "city", COALESCE("state", (SELECT "state" FROM providers WHERE "state" IS NOT NULL GROUP BY "state" ORDER BY COUNT(*) DESC, "state" LIMIT 1), 'Unknown') AS "state", COALESCE("provider_type", (SELECT "provider_type" FROM providers WHERE "provider_type" IS NOT NULL GROUP BY "provider_type" ORDER BY COUNT(*) DESC, "provider_type" LIMIT 1), 'Unknown') AS "provider_type", COALESCE("ownership_type", (SELECT "ownership_type" FROM providers WHERE "ownership_type" IS NOT NULL GROUP BY "ownership_type" ORDER BY COUNT(*) DESC, "ownership_type" LIMIT 1), 'Unknown') AS "ownership_type", COALESCE(CAST("certified_beds" AS DOUBLE), (SELECT median(CAST("certified_beds" AS DOUBLE)) FROM providers)) AS "certified_beds", COALESCE(CAST("residents_per_day" AS DOUBLE), (SELECT median(CAST("residents_per_day" AS DOUBLE)) FROM providers)) AS "residents_per_day", COALESCE(CAST("nurse_hours" AS DOUBLE), (SELECT median(CAST("nurse_hours" AS DOUBLE)) FROM providers)) AS "nurse_hours", COALESCE(CAST("total_fines" AS DOUBLE), (SELECT median(CAST("total_fines" AS DOUBLE)) FROM providers)) AS "total_fines", COALESCE(CAST("turnover_pct" AS DOUBLE), (SELECT median(CAST("turnover_pct" AS DOUBLE)) FROM providers)) AS "turnover_pct", COALESCE(CAST("overall_rating" AS DOUBLE), (SELECT median(CAST("overall_rating" AS DOUBLE)) FROM providers)) AS "overall_rating", COALESCE("processing_date", (SELECT "processing_date" FROM providers WHERE "processing_date" IS NOT NULL GROUP BY "processing_date" ORDER BY COUNT(*) DESC, "processing_date" LIMIT 1), 'Unknown') AS "processing_date"
  FROM providers
), d AS (SELECT DISTINCT * FROM filled),
f AS (SELECT quantile_cont("certified_beds", 0.25) AS "certified_beds__q1", quantile_cont("certified_beds", 0.75) AS "certified_beds__q3",
       quantile_cont("residents_per_day", 0.25) AS "residents_per_day__q1", quantile_cont("residents_per_day", 0.75) AS "residents_per_day__q3",
       quantile_cont("nurse_hours", 0.25) AS "nurse_hours__q1", quantile_cont("nurse_hours", 0.75) AS "nurse_hours__q3",
       quantile_cont("total_fines", 0.25) AS "total_fines__q1", quantile_cont("total_fines", 0.75) AS "total_fines__q3",
       quantile_cont("turnover_pct", 0.25) AS "turnover_pct__q1", quantile_cont("turnover_pct", 0.75) AS "turnover_pct__q3",
       quantile_cont("overall_rating", 0.25) AS "overall_rating__q1", quantile_cont("overall_rating", 0.75) AS "overall_rating__q3" FROM d)
SELECT d."ccn", d."provider_name", d."city", d."state", d."provider_type", d."ownership_type", CASE WHEN CAST(d."certified_beds" AS DOUBLE) < (f."certified_beds__q1" - 1.5 * (f."certified_beds__q3" - f."certified_beds__q1")) THEN (f."certified_beds__q1" - 1.5 * (f."certified_beds__q3" - f."certified_beds__q1")) WHEN CAST(d."certified_beds" AS DOUBLE) > (f."certified_beds__q3" + 1.5 * (f."certified_beds__q3" - f."certified_beds__q1")) THEN (f."certified_beds__q3" + 1.5 * (f."certified_beds__q3" - f."certified_beds__q1")) ELSE CAST(d."certified_beds" AS DOUBLE) END AS "certified_beds", CASE WHEN CAST(d."residents_per_day" AS DOUBLE) < (f."residents_per_day__q1" - 1.5 * (f."residents_per_day__q3" - f."residents_per_day__q1")) THEN (f."residents_per_day__q1" - 1.5 * (f."residents_per_day__q3" - f."residents_per_day__q1")) WHEN CAST(d."residents_per_day" AS DOUBLE) > (f."residents_per_day__q3" + 1.5 * (f."residents_per_day__q3" - f."residents_per_day__q1")) THEN (f."residents_per_day__q3" + 1.5 * (f."residents_per_day__q3" - f."residents_per_day__q1")) ELSE CAST(d."residents_per_day" AS DOUBLE) END AS "residents_per_day", CASE WHEN CAST(d."nurse_hours" AS DOUBLE) < (f."nurse_hours__q1" - 1.5 * (f."nurse_hours__q3" - f."nurse_hours__q1")) THEN (f."nurse_hours__q1" - 1.5 * (f."nurse_hours__q3" - f."nurse_hours__q1")) WHEN CAST(d."nurse_hours" AS DOUBLE) > (f."nurse_hours__q3" + 1.5 * (f."nurse_hours__q3" - f."nurse_hours__q1")) THEN (f."nurse_hours__q3" + 1.5 * (f."nurse_hours__q3" - f."nurse_hours__q1")) ELSE CAST(d."nurse_hours" AS DOUBLE) END AS "nurse_hours", CASE WHEN CAST(d."total_fines" AS DOUBLE) < (f."total_fines__q1" - 1.5 * (f."total_fines__q3" - f."total_fines__q1")) THEN (f."total_fines__q1" - 1.5 * (f."total_fines__q3" - f."total_fines__q1")) WHEN CAST(d."total_fines" AS DOUBLE) > (f."total_fines__q3" + 1.5 * (f."total_fines__q3" - f."total_fines__q1")) THEN (f."total_fines__q3" + 1.5 * (f."total_fines__q3" - f."total_fines__q1")) ELSE CAST(d."total_fines" AS DOUBLE) END AS "total_fines", CASE WHEN CAST(d."turnover_pct" AS DOUBLE) < (f."turnover_pct__q1" - 1.5 * (f."turnover_pct__q3" - f."turnover_pct__q1")) THEN (f."turnover_pct__q1" - 1.5 * (f."turnover_pct__q3" - f."turnover_pct__q1")) WHEN CAST(d."turnover_pct" AS DOUBLE) > (f."turnover_pct__q3" + 1.5 * (f."turnover_pct__q3" - f."turnover_pct__q1")) THEN (f."turnover_pct__q3" + 1.5 * (f."turnover_pct__q3" - f."turnover_pct__q1")) ELSE CAST(d."turnover_pct" AS DOUBLE) END AS "turnover_pct", CASE WHEN CAST(d."overall_rating" AS DOUBLE) < (f."overall_rating__q1" - 1.5 * (f."overall_rating__q3" - f."overall_rating__q1")) THEN (f."overall_rating__q1" - 1.5 * (f."overall_rating__q3" - f."overall_rating__q1")) WHEN CAST(d."overall_rating" AS DOUBLE) > (f."overall_rating__q3" + 1.5 * (f."overall_rating__q3" - f."overall_rating__q1")) THEN (f."overall_rating__q3" + 1.5 * (f."overall_rating__q3" - f."overall_rating__q1")) ELSE CAST(d."overall_rating" AS DOUBLE) END AS "overall_rating", d."processing_date"
FROM d, f
), cv AS (
WITH filled AS (
  SELECT COALESCE("ccn", (SELECT "ccn" FROM vbp_performance WHERE "ccn" IS NOT NULL GROUP BY "ccn" ORDER BY COUNT(*) DESC, "ccn" LIMIT 1), 'Unknown') AS "ccn", COALESCE("provider_name", (SELECT "provider_name" FROM vbp_performance WHERE "provider_name" IS NOT NULL GROUP BY "provider_name" ORDER BY COUNT(*) DESC, "provider_name" LIMIT 1), 'Unknown') AS "provider_name", COALESCE("city", (SELECT "city" FROM vbp_performance WHERE "city" IS NOT NULL GROUP BY "city" ORDER BY COUNT(*) DESC, "city" LIMIT 1), 'Unknown') AS "city", COALESCE("state", (SELECT "state" FROM vbp_performance WHERE "state" IS NOT NULL GROUP BY "state" ORDER BY COUNT(*) DESC, "state" LIMIT 1), 'Unknown') AS "state", COALESCE(CAST("baseline_readmission_rate" AS DOUBLE), (SELECT median(CAST("baseline_readmission_rate" AS DOUBLE)) FROM vbp_performance)) AS "baseline_readmission_rate", COALESCE(CAST("readmission_rate" AS DOUBLE), (SELECT median(CAST("readmission_rate" AS DOUBLE)) FROM vbp_performance)) AS "readmission_rate", COALESCE(CAST("achievement_score" AS DOUBLE), (SELECT median(CAST("achievement_score" AS DOUBLE)) FROM vbp_performance)) AS "achievement_score", COALESCE(CAST("improvement_score" AS DOUBLE), (SELECT median(CAST("improvement_score" AS DOUBLE)) FROM vbp_performance)) AS "improvement_score", COALESCE(CAST("performance_score" AS DOUBLE), (SELECT median(CAST("performance_score" AS DOUBLE)) FROM vbp_performance)) AS "performance_score", COALESCE(CAST("incentive_multiplier" AS DOUBLE), (SELECT median(CAST("incentive_multiplier" AS DOUBLE)) FROM vbp_performance)) AS "incentive_multiplier", COALESCE(CAST("ranking" AS DOUBLE), (SELECT median(CAST("ranking" AS DOUBLE)) FROM vbp_performance)) AS "ranking"
  FROM vbp_performance
), d AS (SELECT DISTINCT * FROM filled),
f AS (SELECT quantile_cont("baseline_readmission_rate", 0.25) AS "baseline_readmission_rate__q1", quantile_cont("baseline_readmission_rate", 0.75) AS "baseline_readmission_rate__q3",
       quantile_cont("readmission_rate", 0.25) AS "readmission_rate__q1", quantile_cont("readmission_rate", 0.75) AS "readmission_rate__q3",
       quantile_cont("achievement_score", 0.25) AS "achievement_score__q1", quantile_cont("achievement_score", 0.75) AS "achievement_score__q3",
       quantile_cont("improvement_score", 0.25) AS "improvement_score__q1", quantile_cont("improvement_score", 0.75) AS "improvement_score__q3",
       quantile_cont("performance_score", 0.25) AS "performance_score__q1", quantile_cont("performance_score", 0.75) AS "performance_score__q3",
       quantile_cont("incentive_multiplier", 0.25) AS "incentive_multiplier__q1", quantile_cont("incentive_multiplier", 0.75) AS "incentive_multiplier__q3",
       quantile_cont("ranking", 0.25) AS "ranking__q1", quantile_cont("ranking", 0.75) AS "ranking__q3" FROM d)
SELECT d."ccn", d."provider_name", d."city", d."state", CASE WHEN CAST(d."baseline_readmission_rate" AS DOUBLE) < (f."baseline_readmission_rate__q1" - 1.5 * (f."baseline_readmission_rate__q3" - f."baseline_readmission_rate__q1")) THEN (f."baseline_readmission_rate__q1" - 1.5 * (f."baseline_readmission_rate__q3" - f."baseline_readmission_rate__q1")) WHEN CAST(d."baseline_readmission_rate" AS DOUBLE) > (f."baseline_readmission_rate__q3" + 1.5 * (f."baseline_readmission_rate__q3" - f."baseline_readmission_rate__q1")) THEN (f."baseline_readmission_rate__q3" + 1.5 * (f."baseline_readmission_rate__q3" - f."baseline_readmission_rate__q1")) ELSE CAST(d."baseline_readmission_rate" AS DOUBLE) END AS "baseline_readmission_rate", CASE WHEN CAST(d."readmission_rate" AS DOUBLE) < (f."readmission_rate__q1" - 1.5 * (f."readmission_rate__q3" - f."readmission_rate__q1")) THEN (f."readmission_rate__q1" - 1.5 * (f."readmission_rate__q3" - f."readmission_rate__q1")) WHEN CAST(d."readmission_rate" AS DOUBLE) > (f."readmission_rate__q3" + 1.5 * (f."readmission_rate__q3" - f."readmission_rate__q1")) THEN (f."readmission_rate__q3" + 1.5 * (f."readmission_rate__q3" - f."readmission_rate__q1")) ELSE CAST(d."readmission_rate" AS DOUBLE) END AS "readmission_rate", CASE WHEN CAST(d."achievement_score" AS DOUBLE) < (f."achievement_score__q1" - 1.5 * (f."achievement_score__q3" - f."achievement_score__q1")) THEN (f."achievement_score__q1" - 1.5 * (f."achievement_score__q3" - f."achievement_score__q1")) WHEN CAST(d."achievement_score" AS DOUBLE) > (f."achievement_score__q3" + 1.5 * (f."achievement_score__q3" - f."achievement_score__q1")) THEN (f."achievement_score__q3" + 1.5 * (f."achievement_score__q3" - f."achievement_score__q1")) ELSE CAST(d."achievement_score" AS DOUBLE) END AS "achievement_score", CASE WHEN CAST(d."improvement_score" AS DOUBLE) < (f."improvement_score__q1" - 1.5 * (f."improvement_score__q3" - f."improvement_score__q1")) THEN (f."improvement_score__q1" - 1.5 * (f."improvement_score__q3" - f."improvement_score__q1")) WHEN CAST(d."improvement_score" AS DOUBLE) > (f."improvement_score__q3" + 1.5 * (f."improvement_score__q3" - f."improvement_score__q1")) THEN (f."improvement_score__q3" + 1.5 * (f."improvement_score__q3" - f."improvement_score__q1")) ELSE CAST(d."improvement_score" AS DOUBLE) END AS "improvement_score", CASE WHEN CAST(d."performance_score" AS DOUBLE) < (f."performance_score__q1" - 1.5 * (f."performance_score__q3" - f."performance_score__q1")) THEN (f."performance_score__q1" - 1.5 * (f."performance_score__q3" - f."performance_score__q1")) WHEN CAST(d."performance_score" AS DOUBLE) > (f."performance_score__q3" + 1.5 * (f."performance_score__q3" - f."performance_score__q1")) THEN (f."performance_score__q3" + 1.5 * (f."performance_score__q3" - f."performance_score__q1")) ELSE CAST(d."performance_score" AS DOUBLE) END AS "performance_score", CASE WHEN CAST(d."incentive_multiplier" AS DOUBLE) < (f."incentive_multiplier__q1" - 1.5 * (f."incentive_multiplier__q3" - f."incentive_multiplier__q1")) THEN (f."incentive_multiplier__q1" - 1.5 * (f."incentive_multiplier__q3" - f."incentive_multiplier__q1")) WHEN CAST(d."incentive_multiplier" AS DOUBLE) > (f."incentive_multiplier__q3" + 1.5 * (f."incentive_multiplier__q3" - f."incentive_multiplier__q1")) THEN (f."incentive_multiplier__q3" + 1.5 * (f."incentive_multiplier__q3" - f."incentive_multiplier__q1")) ELSE CAST(d."incentive_multiplier" AS DOUBLE) END AS "incentive_multiplier", CASE WHEN CAST(d."ranking" AS DOUBLE) < (f."ranking__q1" - 1.5 * (f."ranking__q3" - f."ranking__q1")) THEN (f."ranking__q1" - 1.5 * (f."ranking__q3" - f."ranking__q1")) WHEN CAST(d."ranking" AS DOUBLE) > (f."ranking__q3" + 1.5 * (f."ranking__q3" - f."ranking__q1")) THEN (f."ranking__q3" + 1.5 * (f."ranking__q3" - f."ranking__q1")) ELSE CAST(d."ranking" AS DOUBLE) END AS "ranking"
FROM d, f
), pairs AS (
  SELECT v.state, v.readmission_rate AS y, p.nurse_hours AS x
  FROM cv v JOIN cp p ON CAST(v.ccn AS VARCHAR) = CAST(p.ccn AS VARCHAR)
  WHERE v.readmission_rate IS NOT NULL AND p.nurse_hours IS NOT NULL
)
SELECT state,
       round(CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
                  ELSE covar_pop(y, x) / (stddev_pop(y) * stddev_pop(x)) END * 10000) / 10000 + 0e0
         AS correlation_staffing_readmission
FROM pairs
GROUP BY state
ORDER BY correlation_staffing_readmission ASC NULLS LAST, state

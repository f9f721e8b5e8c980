-- The facility performance table filled, de-duplicated and capped.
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

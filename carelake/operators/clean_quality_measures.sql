-- The quality measure table filled, de-duplicated and capped.
WITH filled AS (
  SELECT COALESCE("ccn", (SELECT "ccn" FROM quality_measures WHERE "ccn" IS NOT NULL GROUP BY "ccn" ORDER BY COUNT(*) DESC, "ccn" LIMIT 1), 'Unknown') AS "ccn", COALESCE("state", (SELECT "state" FROM quality_measures WHERE "state" IS NOT NULL GROUP BY "state" ORDER BY COUNT(*) DESC, "state" LIMIT 1), 'Unknown') AS "state", COALESCE(CAST("measure_code" AS DOUBLE), (SELECT median(CAST("measure_code" AS DOUBLE)) FROM quality_measures)) AS "measure_code", COALESCE("measure_description", (SELECT "measure_description" FROM quality_measures WHERE "measure_description" IS NOT NULL GROUP BY "measure_description" ORDER BY COUNT(*) DESC, "measure_description" LIMIT 1), 'Unknown') AS "measure_description", COALESCE("resident_type", (SELECT "resident_type" FROM quality_measures WHERE "resident_type" IS NOT NULL GROUP BY "resident_type" ORDER BY COUNT(*) DESC, "resident_type" LIMIT 1), 'Unknown') AS "resident_type", COALESCE(CAST("q1_score" AS DOUBLE), (SELECT median(CAST("q1_score" AS DOUBLE)) FROM quality_measures)) AS "q1_score", COALESCE(CAST("q2_score" AS DOUBLE), (SELECT median(CAST("q2_score" AS DOUBLE)) FROM quality_measures)) AS "q2_score", COALESCE(CAST("q3_score" AS DOUBLE), (SELECT median(CAST("q3_score" AS DOUBLE)) FROM quality_measures)) AS "q3_score", COALESCE(CAST("q4_score" AS DOUBLE), (SELECT median(CAST("q4_score" AS DOUBLE)) FROM quality_measures)) AS "q4_score", COALESCE(CAST("four_quarter_avg" AS DOUBLE), (SELECT median(CAST("four_quarter_avg" AS DOUBLE)) FROM quality_measures)) AS "four_quarter_avg", COALESCE("footnote", (SELECT "footnote" FROM quality_measures WHERE "footnote" IS NOT NULL GROUP BY "footnote" ORDER BY COUNT(*) DESC, "footnote" LIMIT 1), 'Unknown') AS "footnote", COALESCE("used_in_rating", (SELECT "used_in_rating" FROM quality_measures WHERE "used_in_rating" IS NOT NULL GROUP BY "used_in_rating" ORDER BY COUNT(*) DESC, "used_in_rating" LIMIT 1)) AS "used_in_rating", COALESCE("processing_date", (SELECT "processing_date" FROM quality_measures WHERE "processing_date" IS NOT NULL GROUP BY "processing_date" ORDER BY COUNT(*) DESC, "processing_date" LIMIT 1), 'Unknown') AS "processing_date"
  FROM quality_measures
), d AS (SELECT DISTINCT * FROM filled),
f AS (SELECT quantile_cont("measure_code", 0.25) AS "measure_code__q1", quantile_cont("measure_code", 0.75) AS "measure_code__q3",
       quantile_cont("q1_score", 0.25) AS "q1_score__q1", quantile_cont("q1_score", 0.75) AS "q1_score__q3",
       quantile_cont("q2_score", 0.25) AS "q2_score__q1", quantile_cont("q2_score", 0.75) AS "q2_score__q3",
       quantile_cont("q3_score", 0.25) AS "q3_score__q1", quantile_cont("q3_score", 0.75) AS "q3_score__q3",
       quantile_cont("q4_score", 0.25) AS "q4_score__q1", quantile_cont("q4_score", 0.75) AS "q4_score__q3",
       quantile_cont("four_quarter_avg", 0.25) AS "four_quarter_avg__q1", quantile_cont("four_quarter_avg", 0.75) AS "four_quarter_avg__q3" FROM d)
SELECT d."ccn", d."state", CASE WHEN CAST(d."measure_code" AS DOUBLE) < (f."measure_code__q1" - 1.5 * (f."measure_code__q3" - f."measure_code__q1")) THEN (f."measure_code__q1" - 1.5 * (f."measure_code__q3" - f."measure_code__q1")) WHEN CAST(d."measure_code" AS DOUBLE) > (f."measure_code__q3" + 1.5 * (f."measure_code__q3" - f."measure_code__q1")) THEN (f."measure_code__q3" + 1.5 * (f."measure_code__q3" - f."measure_code__q1")) ELSE CAST(d."measure_code" AS DOUBLE) END AS "measure_code", d."measure_description", d."resident_type", CASE WHEN CAST(d."q1_score" AS DOUBLE) < (f."q1_score__q1" - 1.5 * (f."q1_score__q3" - f."q1_score__q1")) THEN (f."q1_score__q1" - 1.5 * (f."q1_score__q3" - f."q1_score__q1")) WHEN CAST(d."q1_score" AS DOUBLE) > (f."q1_score__q3" + 1.5 * (f."q1_score__q3" - f."q1_score__q1")) THEN (f."q1_score__q3" + 1.5 * (f."q1_score__q3" - f."q1_score__q1")) ELSE CAST(d."q1_score" AS DOUBLE) END AS "q1_score", CASE WHEN CAST(d."q2_score" AS DOUBLE) < (f."q2_score__q1" - 1.5 * (f."q2_score__q3" - f."q2_score__q1")) THEN (f."q2_score__q1" - 1.5 * (f."q2_score__q3" - f."q2_score__q1")) WHEN CAST(d."q2_score" AS DOUBLE) > (f."q2_score__q3" + 1.5 * (f."q2_score__q3" - f."q2_score__q1")) THEN (f."q2_score__q3" + 1.5 * (f."q2_score__q3" - f."q2_score__q1")) ELSE CAST(d."q2_score" AS DOUBLE) END AS "q2_score", CASE WHEN CAST(d."q3_score" AS DOUBLE) < (f."q3_score__q1" - 1.5 * (f."q3_score__q3" - f."q3_score__q1")) THEN (f."q3_score__q1" - 1.5 * (f."q3_score__q3" - f."q3_score__q1")) WHEN CAST(d."q3_score" AS DOUBLE) > (f."q3_score__q3" + 1.5 * (f."q3_score__q3" - f."q3_score__q1")) THEN (f."q3_score__q3" + 1.5 * (f."q3_score__q3" - f."q3_score__q1")) ELSE CAST(d."q3_score" AS DOUBLE) END AS "q3_score", CASE WHEN CAST(d."q4_score" AS DOUBLE) < (f."q4_score__q1" - 1.5 * (f."q4_score__q3" - f."q4_score__q1")) THEN (f."q4_score__q1" - 1.5 * (f."q4_score__q3" - f."q4_score__q1")) WHEN CAST(d."q4_score" AS DOUBLE) > (f."q4_score__q3" + 1.5 * (f."q4_score__q3" - f."q4_score__q1")) THEN (f."q4_score__q3" + 1.5 * (f."q4_score__q3" - f."q4_score__q1")) ELSE CAST(d."q4_score" AS DOUBLE) END AS "q4_score", CASE WHEN CAST(d."four_quarter_avg" AS DOUBLE) < (f."four_quarter_avg__q1" - 1.5 * (f."four_quarter_avg__q3" - f."four_quarter_avg__q1")) THEN (f."four_quarter_avg__q1" - 1.5 * (f."four_quarter_avg__q3" - f."four_quarter_avg__q1")) WHEN CAST(d."four_quarter_avg" AS DOUBLE) > (f."four_quarter_avg__q3" + 1.5 * (f."four_quarter_avg__q3" - f."four_quarter_avg__q1")) THEN (f."four_quarter_avg__q3" + 1.5 * (f."four_quarter_avg__q3" - f."four_quarter_avg__q1")) ELSE CAST(d."four_quarter_avg" AS DOUBLE) END AS "four_quarter_avg", d."footnote", d."used_in_rating", d."processing_date"
FROM d, f

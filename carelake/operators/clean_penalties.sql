-- The penalties table filled, de-duplicated and capped.
WITH filled AS (
  SELECT COALESCE("ccn", (SELECT "ccn" FROM penalties WHERE "ccn" IS NOT NULL GROUP BY "ccn" ORDER BY COUNT(*) DESC, "ccn" LIMIT 1), 'Unknown') AS "ccn", COALESCE("provider_name", (SELECT "provider_name" FROM penalties WHERE "provider_name" IS NOT NULL GROUP BY "provider_name" ORDER BY COUNT(*) DESC, "provider_name" LIMIT 1), 'Unknown') AS "provider_name", COALESCE("state", (SELECT "state" FROM penalties WHERE "state" IS NOT NULL GROUP BY "state" ORDER BY COUNT(*) DESC, "state" LIMIT 1), 'Unknown') AS "state", COALESCE("penalty_date", (SELECT "penalty_date" FROM penalties WHERE "penalty_date" IS NOT NULL GROUP BY "penalty_date" ORDER BY COUNT(*) DESC, "penalty_date" LIMIT 1)) AS "penalty_date", COALESCE("penalty_type", (SELECT "penalty_type" FROM penalties WHERE "penalty_type" IS NOT NULL GROUP BY "penalty_type" ORDER BY COUNT(*) DESC, "penalty_type" LIMIT 1), 'Unknown') AS "penalty_type", COALESCE(CAST("fine_amount" AS DOUBLE), (SELECT median(CAST("fine_amount" AS DOUBLE)) FROM penalties)) AS "fine_amount", COALESCE("denial_start_date", (SELECT "denial_start_date" FROM penalties WHERE "denial_start_date" IS NOT NULL GROUP BY "denial_start_date" ORDER BY COUNT(*) DESC, "denial_start_date" LIMIT 1)) AS "denial_start_date", COALESCE(CAST("denial_days" AS DOUBLE), (SELECT median(CAST("denial_days" AS DOUBLE)) FROM penalties)) AS "denial_days"
  FROM penalties
), d AS (SELECT DISTINCT * FROM filled),
f AS (SELECT quantile_cont("fine_amount", 0.25) AS "fine_amount__q1", quantile_cont("fine_amount", 0.75) AS "fine_amount__q3",
       quantile_cont("denial_days", 0.25) AS "denial_days__q1", quantile_cont("denial_days", 0.75) AS "denial_days__q3" FROM d)
SELECT d."ccn", d."provider_name", d."state", d."penalty_date", d."penalty_type", CASE WHEN CAST(d."fine_amount" AS DOUBLE) < (f."fine_amount__q1" - 1.5 * (f."fine_amount__q3" - f."fine_amount__q1")) THEN (f."fine_amount__q1" - 1.5 * (f."fine_amount__q3" - f."fine_amount__q1")) WHEN CAST(d."fine_amount" AS DOUBLE) > (f."fine_amount__q3" + 1.5 * (f."fine_amount__q3" - f."fine_amount__q1")) THEN (f."fine_amount__q3" + 1.5 * (f."fine_amount__q3" - f."fine_amount__q1")) ELSE CAST(d."fine_amount" AS DOUBLE) END AS "fine_amount", d."denial_start_date", CASE WHEN CAST(d."denial_days" AS DOUBLE) < (f."denial_days__q1" - 1.5 * (f."denial_days__q3" - f."denial_days__q1")) THEN (f."denial_days__q1" - 1.5 * (f."denial_days__q3" - f."denial_days__q1")) WHEN CAST(d."denial_days" AS DOUBLE) > (f."denial_days__q3" + 1.5 * (f."denial_days__q3" - f."denial_days__q1")) THEN (f."denial_days__q3" + 1.5 * (f."denial_days__q3" - f."denial_days__q1")) ELSE CAST(d."denial_days" AS DOUBLE) END AS "denial_days"
FROM d, f

-- The inspection citation table filled, de-duplicated and capped.
WITH filled AS (
  SELECT COALESCE("ccn", (SELECT "ccn" FROM health_citations WHERE "ccn" IS NOT NULL GROUP BY "ccn" ORDER BY COUNT(*) DESC, "ccn" LIMIT 1), 'Unknown') AS "ccn", COALESCE("state", (SELECT "state" FROM health_citations WHERE "state" IS NOT NULL GROUP BY "state" ORDER BY COUNT(*) DESC, "state" LIMIT 1), 'Unknown') AS "state", COALESCE("survey_date", (SELECT "survey_date" FROM health_citations WHERE "survey_date" IS NOT NULL GROUP BY "survey_date" ORDER BY COUNT(*) DESC, "survey_date" LIMIT 1)) AS "survey_date", COALESCE("survey_type", (SELECT "survey_type" FROM health_citations WHERE "survey_type" IS NOT NULL GROUP BY "survey_type" ORDER BY COUNT(*) DESC, "survey_type" LIMIT 1), 'Unknown') AS "survey_type", COALESCE("deficiency_prefix", (SELECT "deficiency_prefix" FROM health_citations WHERE "deficiency_prefix" IS NOT NULL GROUP BY "deficiency_prefix" ORDER BY COUNT(*) DESC, "deficiency_prefix" LIMIT 1), 'Unknown') AS "deficiency_prefix", COALESCE("deficiency_category", (SELECT "deficiency_category" FROM health_citations WHERE "deficiency_category" IS NOT NULL GROUP BY "deficiency_category" ORDER BY COUNT(*) DESC, "deficiency_category" LIMIT 1), 'Unknown') AS "deficiency_category", COALESCE("deficiency_tag", (SELECT "deficiency_tag" FROM health_citations WHERE "deficiency_tag" IS NOT NULL GROUP BY "deficiency_tag" ORDER BY COUNT(*) DESC, "deficiency_tag" LIMIT 1), 'Unknown') AS "deficiency_tag", COALESCE("deficiency_text", (SELECT "deficiency_text" FROM health_citations WHERE "deficiency_text" IS NOT NULL GROUP BY "deficiency_text" ORDER BY COUNT(*) DESC, "deficiency_text" LIMIT 1), 'Unknown') AS "deficiency_text", COALESCE("scope_severity", (SELECT "scope_severity" FROM health_citations WHERE "scope_severity" IS NOT NULL GROUP BY "scope_severity" ORDER BY COUNT(*) DESC, "scope_severity" LIMIT 1), 'Unknown') AS "scope_severity", COALESCE("correction_status", (SELECT "correction_status" FROM health_citations WHERE "correction_status" IS NOT NULL GROUP BY "correction_status" ORDER BY COUNT(*) DESC, "correction_status" LIMIT 1), 'Unknown') AS "correction_status", COALESCE("correction_date", (SELECT "correction_date" FROM health_citations WHERE "correction_date" IS NOT NULL GROUP BY "correction_date" ORDER BY COUNT(*) DESC, "correction_date" LIMIT 1)) AS "correction_date", COALESCE(CAST("inspection_cycle" AS DOUBLE), (SELECT median(CAST("inspection_cycle" AS DOUBLE)) FROM health_citations)) AS "inspection_cycle", COALESCE("standard_deficiency", (SELECT "standard_deficiency" FROM health_citations WHERE "standard_deficiency" IS NOT NULL GROUP BY "standard_deficiency" ORDER BY COUNT(*) DESC, "standard_deficiency" LIMIT 1)) AS "standard_deficiency", COALESCE("complaint_deficiency", (SELECT "complaint_deficiency" FROM health_citations WHERE "complaint_deficiency" IS NOT NULL GROUP BY "complaint_deficiency" ORDER BY COUNT(*) DESC, "complaint_deficiency" LIMIT 1)) AS "complaint_deficiency", COALESCE("received_at", (SELECT "received_at" FROM health_citations WHERE "received_at" IS NOT NULL GROUP BY "received_at" ORDER BY COUNT(*) DESC, "received_at" LIMIT 1)) AS "received_at"
  FROM health_citations
), d AS (SELECT DISTINCT * FROM filled),
f AS (SELECT quantile_cont("inspection_cycle", 0.25) AS "inspection_cycle__q1", quantile_cont("inspection_cycle", 0.75) AS "inspection_cycle__q3" FROM d)
SELECT d."ccn", d."state", d."survey_date", d."survey_type", d."deficiency_prefix", d."deficiency_category", d."deficiency_tag", d."deficiency_text", d."scope_severity", d."correction_status", d."correction_date", CASE WHEN CAST(d."inspection_cycle" AS DOUBLE) < (f."inspection_cycle__q1" - 1.5 * (f."inspection_cycle__q3" - f."inspection_cycle__q1")) THEN (f."inspection_cycle__q1" - 1.5 * (f."inspection_cycle__q3" - f."inspection_cycle__q1")) WHEN CAST(d."inspection_cycle" AS DOUBLE) > (f."inspection_cycle__q3" + 1.5 * (f."inspection_cycle__q3" - f."inspection_cycle__q1")) THEN (f."inspection_cycle__q3" + 1.5 * (f."inspection_cycle__q3" - f."inspection_cycle__q1")) ELSE CAST(d."inspection_cycle" AS DOUBLE) END AS "inspection_cycle", d."standard_deficiency", d."complaint_deficiency", d."received_at"
FROM d, f

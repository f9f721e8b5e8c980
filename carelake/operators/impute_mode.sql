-- Penalty text and date columns with gaps filled by their modes.
SELECT COALESCE("ccn", (SELECT "ccn" FROM penalties WHERE "ccn" IS NOT NULL GROUP BY "ccn" ORDER BY COUNT(*) DESC, "ccn" LIMIT 1)) AS "ccn", COALESCE("provider_name", (SELECT "provider_name" FROM penalties WHERE "provider_name" IS NOT NULL GROUP BY "provider_name" ORDER BY COUNT(*) DESC, "provider_name" LIMIT 1)) AS "provider_name", COALESCE("state", (SELECT "state" FROM penalties WHERE "state" IS NOT NULL GROUP BY "state" ORDER BY COUNT(*) DESC, "state" LIMIT 1)) AS "state", COALESCE("penalty_date", (SELECT "penalty_date" FROM penalties WHERE "penalty_date" IS NOT NULL GROUP BY "penalty_date" ORDER BY COUNT(*) DESC, "penalty_date" LIMIT 1)) AS "penalty_date", COALESCE("penalty_type", (SELECT "penalty_type" FROM penalties WHERE "penalty_type" IS NOT NULL GROUP BY "penalty_type" ORDER BY COUNT(*) DESC, "penalty_type" LIMIT 1)) AS "penalty_type", "fine_amount", COALESCE("denial_start_date", (SELECT "denial_start_date" FROM penalties WHERE "denial_start_date" IS NOT NULL GROUP BY "denial_start_date" ORDER BY COUNT(*) DESC, "denial_start_date" LIMIT 1)) AS "denial_start_date", "denial_days"
FROM penalties

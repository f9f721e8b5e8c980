-- Per state and week: citations that first arrived then, fines and payment denials, and the change against the week before.
WITH cited AS (
  SELECT * EXCLUDE (received_at), DATE_TRUNC('week', MIN(received_at))::DATE AS week_start FROM health_citations GROUP BY ALL
), fined AS (
  SELECT *, DATE_TRUNC('week', penalty_date)::DATE AS week_start FROM (SELECT DISTINCT * FROM penalties)
), days AS (
  SELECT received_at::DATE AS day FROM health_citations UNION ALL SELECT penalty_date FROM penalties
), weeks AS (
  SELECT UNNEST(GENERATE_SERIES(DATE_TRUNC('week', MIN(day)), DATE_TRUNC('week', MAX(day)), INTERVAL 7 DAY))::DATE AS week_start FROM days
), states AS (
  SELECT state FROM health_citations UNION SELECT state FROM penalties
), new AS (
  SELECT state, week_start, COUNT(*) AS n, COUNT(*) FILTER (scope_severity BETWEEN 'G' AND 'L') AS harm FROM cited GROUP BY ALL
), top AS (
  SELECT state, week_start, deficiency_tag FROM cited GROUP BY state, week_start, deficiency_tag
  QUALIFY ROW_NUMBER() OVER (PARTITION BY state, week_start ORDER BY COUNT(*) DESC, deficiency_tag) = 1
), paid AS (
  SELECT state, week_start, SUM(fine_amount) FILTER (NOT ISNAN(fine_amount)) AS fines,
         COUNT(*) FILTER (penalty_type = 'Payment Denial') AS denials
  FROM fined GROUP BY ALL
)
SELECT state, week_start, COALESCE(n, 0) AS new_citations, COALESCE(harm, 0) AS harm_citations, deficiency_tag AS top_tag,
       tag_description AS top_description, COALESCE(fines, 0) AS fines, COALESCE(denials, 0) AS payment_denials,
       COALESCE(n, 0) - LAG(COALESCE(n, 0)) OVER (PARTITION BY state ORDER BY week_start) AS citations_change
FROM states CROSS JOIN weeks LEFT JOIN new USING (state, week_start) LEFT JOIN top USING (state, week_start)
LEFT JOIN paid USING (state, week_start) LEFT JOIN citation_tags USING (deficiency_tag)

-- Stars from the share of a state's facilities with a lower inspection score; scores in sixths, so that they compare exactly.
WITH cited AS (
  SELECT DISTINCT * EXCLUDE (received_at) FROM health_citations
), scores AS (
  SELECT ccn, SUM(
    CASE scope_severity WHEN 'D' THEN 4 WHEN 'E' THEN 8 WHEN 'F' THEN 16 WHEN 'G' THEN 20 WHEN 'H' THEN 35
                        WHEN 'I' THEN 45 WHEN 'J' THEN 50 WHEN 'K' THEN 100 WHEN 'L' THEN 150 ELSE 0 END
    * CASE inspection_cycle WHEN 1 THEN 3 WHEN 2 THEN 2 WHEN 3 THEN 1 ELSE 0 END) AS sixths
  FROM cited GROUP BY ccn
), rated AS (
  SELECT p.ccn, p.state, COALESCE(s.sixths, 0)::BIGINT AS sixths
  FROM (SELECT ccn, MIN(state) AS state FROM providers GROUP BY ccn) p LEFT JOIN scores s USING (ccn)
), placed AS (
  SELECT *, 30 * (RANK() OVER (PARTITION BY state ORDER BY sixths) - 1) AS lower, COUNT(*) OVER (PARTITION BY state) AS n FROM rated
)
SELECT ccn, state, sixths / 6.0::DOUBLE AS score,
       CASE WHEN lower < 3 * n THEN 5 WHEN lower < 10 * n THEN 4 WHEN lower < 17 * n THEN 3 WHEN lower < 24 * n THEN 2 ELSE 1 END AS stars
FROM placed

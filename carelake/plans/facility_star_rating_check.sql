-- Stored overall ratings against staffing, readmission and harm-level citations.
WITH latest AS (
  SELECT ccn, MIN(overall_rating) AS overall_rating, MIN(CASE WHEN NOT isnan(nurse_hours) THEN nurse_hours END) AS nurse_hours
  FROM providers p
  WHERE COALESCE(processing_date, '') = (SELECT MAX(COALESCE(processing_date, '')) FROM providers q WHERE q.ccn = p.ccn)
  GROUP BY ccn
), rates AS (
  SELECT ccn, MAX(CASE WHEN NOT isnan(readmission_rate) THEN readmission_rate END) AS readmission_rate
  FROM vbp_performance GROUP BY ccn
), harm AS (
  SELECT ccn, COUNT(*) AS n
  FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM health_citations WHERE scope_severity BETWEEN 'G' AND 'L')
  GROUP BY ccn
), measured AS (
  SELECT ccn, overall_rating, nurse_hours, readmission_rate, COALESCE(n, 0) AS harm_citations,
         CAST(COALESCE(nurse_hours < 3.5, FALSE) AS INTEGER) + CAST(COALESCE(readmission_rate >= 0.22, FALSE) AS INTEGER)
           + CAST(COALESCE(n, 0) > 0 AS INTEGER) AS signals
  FROM latest LEFT JOIN rates USING (ccn) LEFT JOIN harm USING (ccn)
)
SELECT *, CASE WHEN overall_rating IS NULL THEN 'unrated'
               WHEN overall_rating >= 4 AND signals >= 2 THEN 'rated above measures'
               WHEN overall_rating <= 2 AND signals = 0 AND nurse_hours IS NOT NULL AND readmission_rate IS NOT NULL
                 THEN 'rated below measures'
               ELSE 'agrees' END AS verdict
FROM measured

-- Performance ccns with no exact facility match, and whether a zero-padded facility id exists.
WITH missing AS (
  SELECT ccn, CAST(COUNT(*) AS BIGINT) AS vbp_rows
  FROM vbp_performance
  WHERE ccn NOT IN (SELECT ccn FROM providers WHERE ccn IS NOT NULL)
  GROUP BY ccn
)
SELECT m.ccn, m.vbp_rows,
       EXISTS (SELECT 1 FROM providers p
               WHERE length(p.ccn) > length(m.ccn) AND p.ccn = lpad(m.ccn, CAST(length(p.ccn) AS INTEGER), '0')) AS padded_match
FROM missing m

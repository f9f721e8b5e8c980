-- Facilities with more than one row: rows and distinct whole rows.
SELECT ccn, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS versions
FROM (SELECT *, COUNT(*) AS n FROM providers GROUP BY ALL) g
GROUP BY ccn
HAVING SUM(n) > 1

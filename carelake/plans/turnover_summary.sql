-- Mean turnover and share of reporting rows above 75 percent.
SELECT AVG(turnover_pct) AS avg_turnover,
       CAST(COUNT(*) FILTER (WHERE turnover_pct > 75) AS DOUBLE) / NULLIF(COUNT(turnover_pct), 0) AS share_high
FROM providers

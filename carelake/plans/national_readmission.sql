-- National mean readmission rate and rows at or above 0.22.
SELECT AVG(readmission_rate) AS avg_rate,
       CAST(COUNT(*) FILTER (WHERE readmission_rate >= 0.22) AS BIGINT) AS high_facilities
FROM vbp_performance

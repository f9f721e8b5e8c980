-- Mean present readmission rate per facility name and state.
SELECT provider_name, state, round(AVG(readmission_rate) * 100) / 100 + 0e0 AS avg_readmission_rate
FROM vbp_performance
WHERE readmission_rate IS NOT NULL
GROUP BY 1, 2
ORDER BY avg_readmission_rate ASC NULLS LAST, 1, 2

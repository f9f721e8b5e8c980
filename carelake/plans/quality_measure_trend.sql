-- Quarterly score means per measure code and resident type, and the change from Q1 to Q4.
SELECT measure_code, resident_type, CAST(COUNT(*) AS BIGINT) AS facility_rows,
       AVG(q1_score) AS q1_mean, AVG(q2_score) AS q2_mean, AVG(q3_score) AS q3_mean, AVG(q4_score) AS q4_mean,
       AVG(four_quarter_avg) AS four_quarter_mean,
       AVG(q4_score) - AVG(q1_score) AS change
FROM quality_measures
GROUP BY 1, 2

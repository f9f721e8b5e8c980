-- Exact interpolated quartiles and 1.5 IQR fences of every numeric column.
SELECT 'providers' AS table_name, column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT * FROM (SELECT CAST("certified_beds" AS DOUBLE) AS "certified_beds", CAST("residents_per_day" AS DOUBLE) AS "residents_per_day", CAST("nurse_hours" AS DOUBLE) AS "nurse_hours", CAST("total_fines" AS DOUBLE) AS "total_fines", CAST("turnover_pct" AS DOUBLE) AS "turnover_pct", CAST("overall_rating" AS DOUBLE) AS "overall_rating" FROM providers) UNPIVOT INCLUDE NULLS (v FOR column_name IN ("certified_beds", "residents_per_day", "nurse_hours", "total_fines", "turnover_pct", "overall_rating"))) GROUP BY column_name)
UNION ALL
SELECT 'vbp_performance' AS table_name, column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT * FROM (SELECT CAST("baseline_readmission_rate" AS DOUBLE) AS "baseline_readmission_rate", CAST("readmission_rate" AS DOUBLE) AS "readmission_rate", CAST("achievement_score" AS DOUBLE) AS "achievement_score", CAST("improvement_score" AS DOUBLE) AS "improvement_score", CAST("performance_score" AS DOUBLE) AS "performance_score", CAST("incentive_multiplier" AS DOUBLE) AS "incentive_multiplier", CAST("ranking" AS DOUBLE) AS "ranking" FROM vbp_performance) UNPIVOT INCLUDE NULLS (v FOR column_name IN ("baseline_readmission_rate", "readmission_rate", "achievement_score", "improvement_score", "performance_score", "incentive_multiplier", "ranking"))) GROUP BY column_name)
UNION ALL
SELECT 'penalties' AS table_name, column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT * FROM (SELECT CAST("fine_amount" AS DOUBLE) AS "fine_amount", CAST("denial_days" AS DOUBLE) AS "denial_days" FROM penalties) UNPIVOT INCLUDE NULLS (v FOR column_name IN ("fine_amount", "denial_days"))) GROUP BY column_name)
UNION ALL
SELECT 'quality_measures' AS table_name, column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT * FROM (SELECT CAST("measure_code" AS DOUBLE) AS "measure_code", CAST("q1_score" AS DOUBLE) AS "q1_score", CAST("q2_score" AS DOUBLE) AS "q2_score", CAST("q3_score" AS DOUBLE) AS "q3_score", CAST("q4_score" AS DOUBLE) AS "q4_score", CAST("four_quarter_avg" AS DOUBLE) AS "four_quarter_avg" FROM quality_measures) UNPIVOT INCLUDE NULLS (v FOR column_name IN ("measure_code", "q1_score", "q2_score", "q3_score", "q4_score", "four_quarter_avg"))) GROUP BY column_name)
UNION ALL
SELECT 'health_citations' AS table_name, column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT * FROM (SELECT CAST("inspection_cycle" AS DOUBLE) AS "inspection_cycle" FROM health_citations) UNPIVOT INCLUDE NULLS (v FOR column_name IN ("inspection_cycle"))) GROUP BY column_name)

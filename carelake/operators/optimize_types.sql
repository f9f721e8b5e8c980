-- Narrowest lossless integer type of every numeric column.
SELECT 'providers' AS table_name, 'certified_beds' AS column_name, 'bigint' AS input_type,
       CASE WHEN COUNT("certified_beds") > 0 AND bool_and(CAST("certified_beds" AS DOUBLE) = floor(CAST("certified_beds" AS DOUBLE))) THEN
         CASE WHEN MIN("certified_beds") >= -128 AND MAX("certified_beds") <= 127 THEN 'tinyint'
              WHEN MIN("certified_beds") >= -32768 AND MAX("certified_beds") <= 32767 THEN 'smallint'
              WHEN MIN("certified_beds") >= -2147483648 AND MAX("certified_beds") <= 2147483647 THEN 'int'
              WHEN MIN("certified_beds") >= -9223372036854775808 AND MAX("certified_beds") <= 9223372036854775807 THEN 'bigint'
              ELSE 'bigint' END
       ELSE 'bigint' END AS output_type
FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'residents_per_day' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("residents_per_day") > 0 AND bool_and(CAST("residents_per_day" AS DOUBLE) = floor(CAST("residents_per_day" AS DOUBLE))) THEN
         CASE WHEN MIN("residents_per_day") >= -128 AND MAX("residents_per_day") <= 127 THEN 'tinyint'
              WHEN MIN("residents_per_day") >= -32768 AND MAX("residents_per_day") <= 32767 THEN 'smallint'
              WHEN MIN("residents_per_day") >= -2147483648 AND MAX("residents_per_day") <= 2147483647 THEN 'int'
              WHEN MIN("residents_per_day") >= -9223372036854775808 AND MAX("residents_per_day") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'nurse_hours' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("nurse_hours") > 0 AND bool_and(CAST("nurse_hours" AS DOUBLE) = floor(CAST("nurse_hours" AS DOUBLE))) THEN
         CASE WHEN MIN("nurse_hours") >= -128 AND MAX("nurse_hours") <= 127 THEN 'tinyint'
              WHEN MIN("nurse_hours") >= -32768 AND MAX("nurse_hours") <= 32767 THEN 'smallint'
              WHEN MIN("nurse_hours") >= -2147483648 AND MAX("nurse_hours") <= 2147483647 THEN 'int'
              WHEN MIN("nurse_hours") >= -9223372036854775808 AND MAX("nurse_hours") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'total_fines' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("total_fines") > 0 AND bool_and(CAST("total_fines" AS DOUBLE) = floor(CAST("total_fines" AS DOUBLE))) THEN
         CASE WHEN MIN("total_fines") >= -128 AND MAX("total_fines") <= 127 THEN 'tinyint'
              WHEN MIN("total_fines") >= -32768 AND MAX("total_fines") <= 32767 THEN 'smallint'
              WHEN MIN("total_fines") >= -2147483648 AND MAX("total_fines") <= 2147483647 THEN 'int'
              WHEN MIN("total_fines") >= -9223372036854775808 AND MAX("total_fines") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'turnover_pct' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("turnover_pct") > 0 AND bool_and(CAST("turnover_pct" AS DOUBLE) = floor(CAST("turnover_pct" AS DOUBLE))) THEN
         CASE WHEN MIN("turnover_pct") >= -128 AND MAX("turnover_pct") <= 127 THEN 'tinyint'
              WHEN MIN("turnover_pct") >= -32768 AND MAX("turnover_pct") <= 32767 THEN 'smallint'
              WHEN MIN("turnover_pct") >= -2147483648 AND MAX("turnover_pct") <= 2147483647 THEN 'int'
              WHEN MIN("turnover_pct") >= -9223372036854775808 AND MAX("turnover_pct") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'overall_rating' AS column_name, 'bigint' AS input_type,
       CASE WHEN COUNT("overall_rating") > 0 AND bool_and(CAST("overall_rating" AS DOUBLE) = floor(CAST("overall_rating" AS DOUBLE))) THEN
         CASE WHEN MIN("overall_rating") >= -128 AND MAX("overall_rating") <= 127 THEN 'tinyint'
              WHEN MIN("overall_rating") >= -32768 AND MAX("overall_rating") <= 32767 THEN 'smallint'
              WHEN MIN("overall_rating") >= -2147483648 AND MAX("overall_rating") <= 2147483647 THEN 'int'
              WHEN MIN("overall_rating") >= -9223372036854775808 AND MAX("overall_rating") <= 9223372036854775807 THEN 'bigint'
              ELSE 'bigint' END
       ELSE 'bigint' END AS output_type
FROM providers
UNION ALL
SELECT 'vbp_performance' AS table_name, 'baseline_readmission_rate' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("baseline_readmission_rate") > 0 AND bool_and(CAST("baseline_readmission_rate" AS DOUBLE) = floor(CAST("baseline_readmission_rate" AS DOUBLE))) THEN
         CASE WHEN MIN("baseline_readmission_rate") >= -128 AND MAX("baseline_readmission_rate") <= 127 THEN 'tinyint'
              WHEN MIN("baseline_readmission_rate") >= -32768 AND MAX("baseline_readmission_rate") <= 32767 THEN 'smallint'
              WHEN MIN("baseline_readmission_rate") >= -2147483648 AND MAX("baseline_readmission_rate") <= 2147483647 THEN 'int'
              WHEN MIN("baseline_readmission_rate") >= -9223372036854775808 AND MAX("baseline_readmission_rate") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM vbp_performance
UNION ALL
SELECT 'vbp_performance' AS table_name, 'readmission_rate' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("readmission_rate") > 0 AND bool_and(CAST("readmission_rate" AS DOUBLE) = floor(CAST("readmission_rate" AS DOUBLE))) THEN
         CASE WHEN MIN("readmission_rate") >= -128 AND MAX("readmission_rate") <= 127 THEN 'tinyint'
              WHEN MIN("readmission_rate") >= -32768 AND MAX("readmission_rate") <= 32767 THEN 'smallint'
              WHEN MIN("readmission_rate") >= -2147483648 AND MAX("readmission_rate") <= 2147483647 THEN 'int'
              WHEN MIN("readmission_rate") >= -9223372036854775808 AND MAX("readmission_rate") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM vbp_performance
UNION ALL
SELECT 'vbp_performance' AS table_name, 'achievement_score' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("achievement_score") > 0 AND bool_and(CAST("achievement_score" AS DOUBLE) = floor(CAST("achievement_score" AS DOUBLE))) THEN
         CASE WHEN MIN("achievement_score") >= -128 AND MAX("achievement_score") <= 127 THEN 'tinyint'
              WHEN MIN("achievement_score") >= -32768 AND MAX("achievement_score") <= 32767 THEN 'smallint'
              WHEN MIN("achievement_score") >= -2147483648 AND MAX("achievement_score") <= 2147483647 THEN 'int'
              WHEN MIN("achievement_score") >= -9223372036854775808 AND MAX("achievement_score") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM vbp_performance
UNION ALL
SELECT 'vbp_performance' AS table_name, 'improvement_score' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("improvement_score") > 0 AND bool_and(CAST("improvement_score" AS DOUBLE) = floor(CAST("improvement_score" AS DOUBLE))) THEN
         CASE WHEN MIN("improvement_score") >= -128 AND MAX("improvement_score") <= 127 THEN 'tinyint'
              WHEN MIN("improvement_score") >= -32768 AND MAX("improvement_score") <= 32767 THEN 'smallint'
              WHEN MIN("improvement_score") >= -2147483648 AND MAX("improvement_score") <= 2147483647 THEN 'int'
              WHEN MIN("improvement_score") >= -9223372036854775808 AND MAX("improvement_score") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM vbp_performance
UNION ALL
SELECT 'vbp_performance' AS table_name, 'performance_score' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("performance_score") > 0 AND bool_and(CAST("performance_score" AS DOUBLE) = floor(CAST("performance_score" AS DOUBLE))) THEN
         CASE WHEN MIN("performance_score") >= -128 AND MAX("performance_score") <= 127 THEN 'tinyint'
              WHEN MIN("performance_score") >= -32768 AND MAX("performance_score") <= 32767 THEN 'smallint'
              WHEN MIN("performance_score") >= -2147483648 AND MAX("performance_score") <= 2147483647 THEN 'int'
              WHEN MIN("performance_score") >= -9223372036854775808 AND MAX("performance_score") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM vbp_performance
UNION ALL
SELECT 'vbp_performance' AS table_name, 'incentive_multiplier' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("incentive_multiplier") > 0 AND bool_and(CAST("incentive_multiplier" AS DOUBLE) = floor(CAST("incentive_multiplier" AS DOUBLE))) THEN
         CASE WHEN MIN("incentive_multiplier") >= -128 AND MAX("incentive_multiplier") <= 127 THEN 'tinyint'
              WHEN MIN("incentive_multiplier") >= -32768 AND MAX("incentive_multiplier") <= 32767 THEN 'smallint'
              WHEN MIN("incentive_multiplier") >= -2147483648 AND MAX("incentive_multiplier") <= 2147483647 THEN 'int'
              WHEN MIN("incentive_multiplier") >= -9223372036854775808 AND MAX("incentive_multiplier") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM vbp_performance
UNION ALL
SELECT 'vbp_performance' AS table_name, 'ranking' AS column_name, 'bigint' AS input_type,
       CASE WHEN COUNT("ranking") > 0 AND bool_and(CAST("ranking" AS DOUBLE) = floor(CAST("ranking" AS DOUBLE))) THEN
         CASE WHEN MIN("ranking") >= -128 AND MAX("ranking") <= 127 THEN 'tinyint'
              WHEN MIN("ranking") >= -32768 AND MAX("ranking") <= 32767 THEN 'smallint'
              WHEN MIN("ranking") >= -2147483648 AND MAX("ranking") <= 2147483647 THEN 'int'
              WHEN MIN("ranking") >= -9223372036854775808 AND MAX("ranking") <= 9223372036854775807 THEN 'bigint'
              ELSE 'bigint' END
       ELSE 'bigint' END AS output_type
FROM vbp_performance
UNION ALL
SELECT 'penalties' AS table_name, 'fine_amount' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("fine_amount") > 0 AND bool_and(CAST("fine_amount" AS DOUBLE) = floor(CAST("fine_amount" AS DOUBLE))) THEN
         CASE WHEN MIN("fine_amount") >= -128 AND MAX("fine_amount") <= 127 THEN 'tinyint'
              WHEN MIN("fine_amount") >= -32768 AND MAX("fine_amount") <= 32767 THEN 'smallint'
              WHEN MIN("fine_amount") >= -2147483648 AND MAX("fine_amount") <= 2147483647 THEN 'int'
              WHEN MIN("fine_amount") >= -9223372036854775808 AND MAX("fine_amount") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM penalties
UNION ALL
SELECT 'penalties' AS table_name, 'denial_days' AS column_name, 'bigint' AS input_type,
       CASE WHEN COUNT("denial_days") > 0 AND bool_and(CAST("denial_days" AS DOUBLE) = floor(CAST("denial_days" AS DOUBLE))) THEN
         CASE WHEN MIN("denial_days") >= -128 AND MAX("denial_days") <= 127 THEN 'tinyint'
              WHEN MIN("denial_days") >= -32768 AND MAX("denial_days") <= 32767 THEN 'smallint'
              WHEN MIN("denial_days") >= -2147483648 AND MAX("denial_days") <= 2147483647 THEN 'int'
              WHEN MIN("denial_days") >= -9223372036854775808 AND MAX("denial_days") <= 9223372036854775807 THEN 'bigint'
              ELSE 'bigint' END
       ELSE 'bigint' END AS output_type
FROM penalties
UNION ALL
SELECT 'quality_measures' AS table_name, 'measure_code' AS column_name, 'bigint' AS input_type,
       CASE WHEN COUNT("measure_code") > 0 AND bool_and(CAST("measure_code" AS DOUBLE) = floor(CAST("measure_code" AS DOUBLE))) THEN
         CASE WHEN MIN("measure_code") >= -128 AND MAX("measure_code") <= 127 THEN 'tinyint'
              WHEN MIN("measure_code") >= -32768 AND MAX("measure_code") <= 32767 THEN 'smallint'
              WHEN MIN("measure_code") >= -2147483648 AND MAX("measure_code") <= 2147483647 THEN 'int'
              WHEN MIN("measure_code") >= -9223372036854775808 AND MAX("measure_code") <= 9223372036854775807 THEN 'bigint'
              ELSE 'bigint' END
       ELSE 'bigint' END AS output_type
FROM quality_measures
UNION ALL
SELECT 'quality_measures' AS table_name, 'q1_score' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("q1_score") > 0 AND bool_and(CAST("q1_score" AS DOUBLE) = floor(CAST("q1_score" AS DOUBLE))) THEN
         CASE WHEN MIN("q1_score") >= -128 AND MAX("q1_score") <= 127 THEN 'tinyint'
              WHEN MIN("q1_score") >= -32768 AND MAX("q1_score") <= 32767 THEN 'smallint'
              WHEN MIN("q1_score") >= -2147483648 AND MAX("q1_score") <= 2147483647 THEN 'int'
              WHEN MIN("q1_score") >= -9223372036854775808 AND MAX("q1_score") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM quality_measures
UNION ALL
SELECT 'quality_measures' AS table_name, 'q2_score' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("q2_score") > 0 AND bool_and(CAST("q2_score" AS DOUBLE) = floor(CAST("q2_score" AS DOUBLE))) THEN
         CASE WHEN MIN("q2_score") >= -128 AND MAX("q2_score") <= 127 THEN 'tinyint'
              WHEN MIN("q2_score") >= -32768 AND MAX("q2_score") <= 32767 THEN 'smallint'
              WHEN MIN("q2_score") >= -2147483648 AND MAX("q2_score") <= 2147483647 THEN 'int'
              WHEN MIN("q2_score") >= -9223372036854775808 AND MAX("q2_score") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM quality_measures
UNION ALL
SELECT 'quality_measures' AS table_name, 'q3_score' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("q3_score") > 0 AND bool_and(CAST("q3_score" AS DOUBLE) = floor(CAST("q3_score" AS DOUBLE))) THEN
         CASE WHEN MIN("q3_score") >= -128 AND MAX("q3_score") <= 127 THEN 'tinyint'
              WHEN MIN("q3_score") >= -32768 AND MAX("q3_score") <= 32767 THEN 'smallint'
              WHEN MIN("q3_score") >= -2147483648 AND MAX("q3_score") <= 2147483647 THEN 'int'
              WHEN MIN("q3_score") >= -9223372036854775808 AND MAX("q3_score") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM quality_measures
UNION ALL
SELECT 'quality_measures' AS table_name, 'q4_score' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("q4_score") > 0 AND bool_and(CAST("q4_score" AS DOUBLE) = floor(CAST("q4_score" AS DOUBLE))) THEN
         CASE WHEN MIN("q4_score") >= -128 AND MAX("q4_score") <= 127 THEN 'tinyint'
              WHEN MIN("q4_score") >= -32768 AND MAX("q4_score") <= 32767 THEN 'smallint'
              WHEN MIN("q4_score") >= -2147483648 AND MAX("q4_score") <= 2147483647 THEN 'int'
              WHEN MIN("q4_score") >= -9223372036854775808 AND MAX("q4_score") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM quality_measures
UNION ALL
SELECT 'quality_measures' AS table_name, 'four_quarter_avg' AS column_name, 'double' AS input_type,
       CASE WHEN COUNT("four_quarter_avg") > 0 AND bool_and(CAST("four_quarter_avg" AS DOUBLE) = floor(CAST("four_quarter_avg" AS DOUBLE))) THEN
         CASE WHEN MIN("four_quarter_avg") >= -128 AND MAX("four_quarter_avg") <= 127 THEN 'tinyint'
              WHEN MIN("four_quarter_avg") >= -32768 AND MAX("four_quarter_avg") <= 32767 THEN 'smallint'
              WHEN MIN("four_quarter_avg") >= -2147483648 AND MAX("four_quarter_avg") <= 2147483647 THEN 'int'
              WHEN MIN("four_quarter_avg") >= -9223372036854775808 AND MAX("four_quarter_avg") <= 9223372036854775807 THEN 'bigint'
              ELSE 'double' END
       ELSE 'double' END AS output_type
FROM quality_measures
UNION ALL
SELECT 'health_citations' AS table_name, 'inspection_cycle' AS column_name, 'bigint' AS input_type,
       CASE WHEN COUNT("inspection_cycle") > 0 AND bool_and(CAST("inspection_cycle" AS DOUBLE) = floor(CAST("inspection_cycle" AS DOUBLE))) THEN
         CASE WHEN MIN("inspection_cycle") >= -128 AND MAX("inspection_cycle") <= 127 THEN 'tinyint'
              WHEN MIN("inspection_cycle") >= -32768 AND MAX("inspection_cycle") <= 32767 THEN 'smallint'
              WHEN MIN("inspection_cycle") >= -2147483648 AND MAX("inspection_cycle") <= 2147483647 THEN 'int'
              WHEN MIN("inspection_cycle") >= -9223372036854775808 AND MAX("inspection_cycle") <= 9223372036854775807 THEN 'bigint'
              ELSE 'bigint' END
       ELSE 'bigint' END AS output_type
FROM health_citations

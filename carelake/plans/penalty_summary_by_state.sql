-- Fines and payment denials per state and penalty year, exact repeats counted once.
SELECT state, CAST(year(penalty_date) AS INTEGER) AS penalty_year,
       CAST(COUNT(*) FILTER (WHERE penalty_type = 'Fine') AS BIGINT) AS fines,
       SUM(CASE WHEN penalty_type = 'Fine' THEN fine_amount END) AS fine_total,
       MAX(CASE WHEN penalty_type = 'Fine' THEN fine_amount END) AS largest_fine,
       CAST(COUNT(*) FILTER (WHERE penalty_type = 'Payment Denial') AS BIGINT) AS denials,
       CAST(SUM(CASE WHEN penalty_type = 'Payment Denial' THEN denial_days END) AS BIGINT) AS denial_days
FROM (SELECT DISTINCT * FROM penalties)
GROUP BY 1, 2

-- Rows received and rows received more than 90 days after the survey, per state and arrival month.
SELECT state, CAST(date_trunc('month', received_at) AS DATE) AS arrival_month,
       CAST(COUNT(*) AS BIGINT) AS citations,
       CAST(COUNT(*) FILTER (WHERE received_at > CAST(survey_date AS TIMESTAMP) + INTERVAL 90 DAY) AS BIGINT) AS late_citations,
       CAST(COUNT(*) FILTER (WHERE received_at > CAST(survey_date AS TIMESTAMP) + INTERVAL 90 DAY) AS DOUBLE) / COUNT(*) AS late_share
FROM health_citations
GROUP BY 1, 2

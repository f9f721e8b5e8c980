-- Deficiencies delivered at two or more distinct times, per facility, and the longest delay in days.
WITH per_citation AS (
  SELECT ccn, COUNT(DISTINCT received_at) AS arrivals, MIN(received_at) AS first_at, MAX(received_at) AS last_at
  FROM health_citations
  GROUP BY ccn, state, survey_date, survey_type, deficiency_prefix, deficiency_category, deficiency_tag,
           deficiency_text, scope_severity, correction_status, correction_date, inspection_cycle,
           standard_deficiency, complaint_deficiency
)
SELECT ccn, CAST(COUNT(*) AS BIGINT) AS resent_citations, CAST(SUM(arrivals - 1) AS BIGINT) AS extra_arrivals,
       CAST(MAX(date_diff('day', CAST(first_at AS DATE), CAST(last_at AS DATE))) AS INTEGER) AS max_delay_days
FROM per_citation
WHERE arrivals > 1
GROUP BY ccn

-- Citations (repeats and re-sent copies removed), facilities cited and severe citations per state and category.
WITH d AS (
  SELECT DISTINCT ccn, state, survey_date, survey_type, deficiency_prefix, deficiency_category, deficiency_tag,
         deficiency_text, scope_severity, correction_status, correction_date, inspection_cycle,
         standard_deficiency, complaint_deficiency
  FROM health_citations
)
SELECT d.state, COALESCE(t.deficiency_category, d.deficiency_category) AS deficiency_category,
       CAST(COUNT(*) AS BIGINT) AS citations,
       CAST(COUNT(DISTINCT d.ccn) AS BIGINT) AS facilities,
       CAST(COUNT(*) FILTER (WHERE d.scope_severity IN ('G', 'H', 'I', 'J', 'K', 'L')) AS BIGINT) AS severe_citations
FROM d LEFT JOIN citation_tags t ON d.deficiency_tag = t.deficiency_tag
GROUP BY 1, 2

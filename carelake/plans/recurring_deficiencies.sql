-- Deficiencies cited on two or more survey dates, with returns after correction and change of severity.
WITH dates AS (
  SELECT ccn, deficiency_prefix, deficiency_tag, survey_date, MAX(scope_severity) AS severity
  FROM health_citations WHERE survey_date IS NOT NULL GROUP BY ALL
), came_back AS (
  SELECT DISTINCT d.ccn, d.deficiency_prefix, d.deficiency_tag, d.survey_date
  FROM dates d JOIN health_citations e
    ON e.ccn = d.ccn AND e.deficiency_prefix = d.deficiency_prefix AND e.deficiency_tag = d.deficiency_tag
   AND e.survey_date < d.survey_date AND e.correction_date < d.survey_date
)
SELECT d.ccn, d.deficiency_prefix, d.deficiency_tag, COUNT(*) AS surveys,
       MIN(d.survey_date) AS first_survey, MAX(d.survey_date) AS last_survey, COUNT(b.survey_date) AS returns,
       MAX(severity) AS worst_severity,
       COALESCE(ARG_MAX(severity, d.survey_date) > ARG_MIN(severity, d.survey_date), FALSE) AS worsened
FROM dates d LEFT JOIN came_back b USING (ccn, deficiency_prefix, deficiency_tag, survey_date)
GROUP BY d.ccn, d.deficiency_prefix, d.deficiency_tag
HAVING COUNT(*) > 1

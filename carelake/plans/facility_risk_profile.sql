-- One row per facility: staffing, utilization, readmission, penalties, citations and risk signals.
WITH prov AS (
  SELECT ccn, ARG_MIN(provider_name, (provider_name, state)) AS provider_name,
         ARG_MIN(state, (provider_name, state)) AS state, AVG(nurse_hours) AS nurse_hours,
         SUM(residents_per_day) FILTER (WHERE certified_beds IS NOT NULL)
           / NULLIF(CAST(SUM(certified_beds) FILTER (WHERE residents_per_day IS NOT NULL) AS DOUBLE), 0) AS bed_utilization
  FROM (SELECT DISTINCT * FROM providers) GROUP BY ccn
), rates AS (
  SELECT ccn, AVG(readmission_rate) AS readmission_rate FROM vbp_performance GROUP BY ccn
), pens AS (
  SELECT ccn, COUNT(*) AS penalties, SUM(CASE WHEN penalty_type = 'Fine' THEN fine_amount END) AS fines_total
  FROM (SELECT DISTINCT * FROM penalties) GROUP BY ccn
), cites AS (
  SELECT ccn, COUNT(*) AS citations,
         COUNT(*) FILTER (WHERE scope_severity IN ('G', 'H', 'I', 'J', 'K', 'L')) AS severe_citations
  FROM (SELECT DISTINCT ccn, state, survey_date, survey_type, deficiency_prefix, deficiency_category, deficiency_tag,
               deficiency_text, scope_severity, correction_status, correction_date, inspection_cycle,
               standard_deficiency, complaint_deficiency FROM health_citations)
  GROUP BY ccn
)
SELECT p.ccn, p.provider_name, p.state, p.nurse_hours, p.bed_utilization, r.readmission_rate,
       CAST(COALESCE(n.penalties, 0) AS BIGINT) AS penalties, n.fines_total,
       CAST(COALESCE(c.citations, 0) AS BIGINT) AS citations,
       CAST(COALESCE(c.severe_citations, 0) AS BIGINT) AS severe_citations,
       CAST((CASE WHEN p.nurse_hours < 3.5 THEN 1 ELSE 0 END)
          + (CASE WHEN r.readmission_rate >= 0.22 THEN 1 ELSE 0 END)
          + (CASE WHEN COALESCE(c.severe_citations, 0) > 0 THEN 1 ELSE 0 END) AS INTEGER) AS risk_signals
FROM prov p
LEFT JOIN rates r ON p.ccn = r.ccn
LEFT JOIN pens n ON p.ccn = n.ccn
LEFT JOIN cites c ON p.ccn = c.ccn

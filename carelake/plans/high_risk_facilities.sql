-- Matched pairs with hours below 3.5 and a readmission rate of 0.22 or more.
SELECT v.provider_name, v.state, v.readmission_rate, p.nurse_hours
FROM vbp_performance v
JOIN providers p ON CAST(v.ccn AS VARCHAR) = CAST(p.ccn AS VARCHAR)
WHERE v.readmission_rate IS NOT NULL AND p.nurse_hours IS NOT NULL
  AND p.nurse_hours < 3.5 AND v.readmission_rate >= 0.22

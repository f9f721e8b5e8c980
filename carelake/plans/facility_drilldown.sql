-- California facility rows with matched readmission rates and the state means.
SELECT p.ccn, p.provider_name, p.certified_beds, p.residents_per_day, p.nurse_hours, p.total_fines,
       v.readmission_rate,
       (SELECT AVG(nurse_hours) FROM providers WHERE state = 'CA') AS state_avg_nurse_hours,
       (SELECT AVG(readmission_rate) FROM vbp_performance WHERE state = 'CA') AS state_avg_readmission_rate
FROM providers p
LEFT JOIN vbp_performance v ON CAST(v.ccn AS VARCHAR) = CAST(p.ccn AS VARCHAR)
WHERE p.state = 'CA'

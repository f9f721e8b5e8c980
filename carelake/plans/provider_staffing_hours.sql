-- Mean nurse hours per facility name across states.
SELECT provider_name, round(AVG(nurse_hours) * 100) / 100 + 0e0 AS avg_staffing_hours_per_resident
FROM providers
GROUP BY provider_name

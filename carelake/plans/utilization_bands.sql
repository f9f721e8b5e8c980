-- Facility rows per bed utilization band; every band listed.
WITH u AS (
  SELECT CASE WHEN certified_beds = 0 THEN NULL
              ELSE residents_per_day / CAST(certified_beds AS DOUBLE) END AS u
  FROM providers
), b AS (
  SELECT CASE WHEN u IS NULL THEN 'unknown' WHEN u < 0.85 THEN 'below' WHEN u <= 0.90 THEN 'target'
              WHEN u <= 1.0 THEN 'above' ELSE 'overcrowded' END AS band
  FROM u
), bands(band) AS (VALUES ('below'), ('target'), ('above'), ('overcrowded'), ('unknown'))
SELECT bands.band, CAST(COUNT(b.band) AS BIGINT) AS facilities
FROM bands LEFT JOIN b ON bands.band = b.band
GROUP BY bands.band

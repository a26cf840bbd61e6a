-- Fixes and satellites per UTC day and 50 km altitude band.
SELECT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(floor(sataltitude / 50) * 50 AS BIGINT) AS band_km, count(*) AS fixes,
       count(DISTINCT satid) AS satellites
FROM fix_archive WHERE timestamp IS NOT NULL AND sataltitude IS NOT NULL
GROUP BY 1, 2

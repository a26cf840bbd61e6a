-- Daily rollup rows of the days 2026-02-01 to 2026-02-07.
SELECT satid, satname, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
       avg(speed_km_s) AS avg_speed, max(sataltitude) AS max_altitude,
       min(sataltitude) AS min_altitude, count(*) AS total_records
FROM fix_archive
WHERE speed_km_s IS NOT NULL
  AND CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-02-01' AND DATE '2026-02-07'
GROUP BY 1, 2, 3

-- The first twenty daily statistics rows ordered by satid, satname, day (NULL first).
WITH r AS (
  SELECT satid, satname, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
         avg(speed_km_s) AS avg_speed, max(sataltitude) AS max_altitude,
         min(sataltitude) AS min_altitude, count(*) AS total_records
  FROM fix_archive WHERE speed_km_s IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM r ORDER BY satid NULLS FIRST, satname NULLS FIRST, day NULLS FIRST LIMIT 20

-- Fresh rollup rows as a table keyed (satid, day) keeps them: the greatest name wins.
WITH r AS (
  SELECT satid, satname, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
         avg(speed_km_s) AS avg_speed, max(sataltitude) AS max_altitude,
         min(sataltitude) AS min_altitude, count(*) AS total_records
  FROM fix_archive WHERE speed_km_s IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY satid, day ORDER BY satname DESC NULLS LAST) AS rn
  FROM r WHERE satid IS NOT NULL AND day IS NOT NULL)
SELECT satid, day, satname, avg_speed, max_altitude, min_altitude, total_records
FROM ranked WHERE rn = 1

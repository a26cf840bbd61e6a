-- Daily rows rolled up to ISO weeks, names merged, the mean weighted by record counts.
WITH r AS (
  SELECT satid, satname, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
         avg(speed_km_s) AS avg_speed, max(sataltitude) AS max_altitude,
         min(sataltitude) AS min_altitude, count(*) AS total_records
  FROM fix_archive WHERE speed_km_s IS NOT NULL GROUP BY 1, 2, 3)
SELECT satid, CAST(date_trunc('week', day) AS DATE) AS week_start, count(DISTINCT day) AS days,
       CAST(sum(total_records) AS BIGINT) AS total_records,
       sum(avg_speed * total_records) / sum(total_records) AS avg_speed,
       max(max_altitude) AS max_altitude, min(min_altitude) AS min_altitude
FROM r WHERE satid IS NOT NULL AND day IS NOT NULL
GROUP BY satid, week_start

-- One summary row per satellite over its whole archived history.
WITH named AS (
  SELECT satid, satname,
         row_number() OVER (PARTITION BY satid ORDER BY timestamp DESC NULLS LAST, satname DESC) AS rn
  FROM fix_archive WHERE satid IS NOT NULL AND satname IS NOT NULL)
SELECT a.satid, count(*) AS fixes, CAST(min(timestamp) AS BIGINT) AS first_seen,
       CAST(max(timestamp) AS BIGINT) AS last_seen,
       count(DISTINCT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE)) AS active_days,
       count(speed_km_s) AS sped_fixes, avg(speed_km_s) AS avg_speed,
       max(sataltitude) AS max_altitude, min(sataltitude) AS min_altitude,
       any_value(n.satname) AS latest_name
FROM fix_archive a LEFT JOIN named n ON n.satid = a.satid AND n.rn = 1
WHERE a.satid IS NOT NULL
GROUP BY a.satid

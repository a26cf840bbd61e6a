-- New, orphaned and changed keys between served daily rows and a fresh keyed rollup.
WITH r AS (
  SELECT satid, satname, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
         avg(speed_km_s) AS avg_speed, max(sataltitude) AS max_altitude,
         min(sataltitude) AS min_altitude, count(*) AS total_records
  FROM fix_archive WHERE speed_km_s IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY satid, day ORDER BY satname DESC NULLS LAST) AS rn
  FROM r WHERE satid IS NOT NULL AND day IS NOT NULL),
n AS (SELECT * FROM ranked WHERE rn = 1),
o AS (SELECT DISTINCT * FROM served_daily),
j AS (
  SELECT o.satid AS o_satid, n.satid AS n_satid, coalesce(o.satid, n.satid) AS satid,
         coalesce(o.day, n.day) AS day,
         o.total_records AS old_total_records, n.total_records AS new_total_records,
         o.avg_speed AS old_avg_speed, n.avg_speed AS new_avg_speed,
         o.satname IS DISTINCT FROM n.satname
         OR o.total_records IS DISTINCT FROM n.total_records
         OR o.max_altitude IS DISTINCT FROM n.max_altitude
         OR o.min_altitude IS DISTINCT FROM n.min_altitude
         OR NOT (
           (o.avg_speed IS NULL AND n.avg_speed IS NULL)
           OR (isnan(o.avg_speed) AND isnan(n.avg_speed))
           OR (NOT isnan(o.avg_speed) AND NOT isnan(n.avg_speed)
               AND abs(o.avg_speed - n.avg_speed)
                   <= 1e-9 * greatest(abs(o.avg_speed), abs(n.avg_speed)))) AS differs
  FROM o FULL OUTER JOIN n ON o.satid = n.satid AND o.day = n.day)
SELECT satid, day,
       CASE WHEN o_satid IS NULL THEN 'new' WHEN n_satid IS NULL THEN 'orphan' ELSE 'changed' END AS status,
       old_total_records, new_total_records, old_avg_speed, new_avg_speed
FROM j WHERE o_satid IS NULL OR n_satid IS NULL OR coalesce(differs, true)

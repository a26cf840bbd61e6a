-- Satellite-days with several rollup rows; the greatest name is the one a keyed table keeps.
WITH r AS (
  SELECT satid, satname, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) AS total_records
  FROM fix_archive WHERE speed_km_s IS NOT NULL GROUP BY 1, 2, 3)
SELECT satid, day, count(DISTINCT satname) AS names, max(satname) AS kept_name,
       CAST(sum(total_records) AS BIGINT) AS total_records_all,
       arg_max(total_records, satname) AS total_records_kept
FROM r WHERE satid IS NOT NULL AND day IS NOT NULL
GROUP BY satid, day HAVING count(*) >= 2

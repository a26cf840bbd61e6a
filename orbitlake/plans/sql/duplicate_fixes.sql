-- (satid, timestamp) keys archived more than once, with the number of distinct full rows.
WITH per_row AS (
  SELECT satid, timestamp, count(*) AS copies FROM fix_archive
  WHERE satid IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY satname, satid, satlatitude, satlongitude, sataltitude, timestamp, eclipsed,
           speed_km_s, datetime, year, month, day, hour)
SELECT satid, timestamp, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS variants
FROM per_row GROUP BY satid, timestamp HAVING sum(copies) > 1

-- Newest served and newest archived fix time per satellite, and the lag between them.
WITH s AS (
  SELECT satid, CAST(max(timestamp) AS BIGINT) AS served_ts, count(*) AS served_rows
  FROM served_positions WHERE satid IS NOT NULL GROUP BY satid),
a AS (
  SELECT satid, CAST(max(timestamp) AS BIGINT) AS archived_ts
  FROM fix_archive WHERE satid IS NOT NULL AND timestamp IS NOT NULL GROUP BY satid)
SELECT coalesce(s.satid, a.satid) AS satid, served_ts, archived_ts, served_rows,
       archived_ts - served_ts AS lag_s
FROM s FULL OUTER JOIN a ON s.satid = a.satid

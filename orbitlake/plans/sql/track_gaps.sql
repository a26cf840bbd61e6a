-- Consecutive distinct fix times of a satellite more than 600 seconds apart.
WITH t AS (
  SELECT DISTINCT satid, CAST(timestamp AS BIGINT) AS ts FROM fix_archive
  WHERE satid IS NOT NULL AND timestamp IS NOT NULL),
p AS (SELECT satid, ts, lag(ts) OVER (PARTITION BY satid ORDER BY ts) AS prev FROM t)
SELECT satid, prev AS gap_start, ts AS gap_end, ts - prev AS gap_s FROM p WHERE ts - prev > 600

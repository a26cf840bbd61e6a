-- Runs of consecutive eclipsed fixes, each step at most 60 seconds.
WITH f AS (
  SELECT satid, CAST(timestamp AS BIGINT) AS ts, bool_or(eclipsed) AS ecl FROM fix_archive
  WHERE satid IS NOT NULL AND timestamp IS NOT NULL AND eclipsed IS NOT NULL
  GROUP BY satid, ts),
p AS (
  SELECT *, lag(ts) OVER w AS pts, lag(ecl) OVER w AS pecl FROM f
  WINDOW w AS (PARTITION BY satid ORDER BY ts)),
m AS (
  SELECT *, CASE WHEN ecl AND (pts IS NULL OR NOT pecl OR ts - pts > 60) THEN 1 ELSE 0 END AS starts
  FROM p),
g AS (SELECT *, sum(starts) OVER (PARTITION BY satid ORDER BY ts) AS run FROM m)
SELECT satid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS fixes
FROM g WHERE ecl GROUP BY satid, run

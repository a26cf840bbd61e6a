-- Every exact name per satellite with first and last time seen.
WITH n AS (
  SELECT satid, satname, CAST(min(timestamp) AS BIGINT) AS first_seen,
         CAST(max(timestamp) AS BIGINT) AS last_seen, count(*) AS fixes
  FROM fix_archive
  WHERE satid IS NOT NULL AND satname IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY satid, satname)
SELECT *, count(*) OVER (PARTITION BY satid) AS names_for_satid FROM n

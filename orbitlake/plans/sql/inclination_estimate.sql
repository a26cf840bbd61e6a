-- Highest absolute latitude per satellite.
SELECT satid, count(*) AS fixes, max(abs(satlatitude)) AS max_abs_lat
FROM fix_archive
WHERE satid IS NOT NULL AND satlatitude IS NOT NULL AND NOT isnan(satlatitude)
GROUP BY satid

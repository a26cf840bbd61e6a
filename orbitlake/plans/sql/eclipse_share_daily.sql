-- Share of each satellite's fixes per UTC day taken in shadow.
SELECT satid, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS fixes,
       count(*) FILTER (WHERE eclipsed) AS eclipsed_fixes,
       count(*) FILTER (WHERE eclipsed) / count(*) AS eclipsed_share
FROM fix_archive
WHERE satid IS NOT NULL AND timestamp IS NOT NULL AND eclipsed IS NOT NULL
GROUP BY 1, 2

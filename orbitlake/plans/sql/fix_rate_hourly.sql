-- Rows and distinct fix times per satellite and UTC hour.
SELECT satid, date_trunc('hour', to_timestamp(timestamp)) AS hour, count(*) AS rows,
       count(DISTINCT timestamp) AS distinct_timestamps
FROM fix_archive WHERE satid IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2

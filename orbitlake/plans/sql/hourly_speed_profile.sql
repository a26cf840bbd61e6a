-- Speed count, mean, minimum and maximum per satellite and UTC hour.
SELECT satid, date_trunc('hour', to_timestamp(timestamp)) AS hour, count(*) AS fixes,
       avg(speed_km_s) AS avg_speed, min(speed_km_s) AS min_speed, max(speed_km_s) AS max_speed
FROM fix_archive
WHERE satid IS NOT NULL AND timestamp IS NOT NULL AND speed_km_s IS NOT NULL
GROUP BY 1, 2

-- Rows, satellites and time range per hourly partition, the default partition included.
SELECT year, month, day, hour, count(*) AS rows, count(DISTINCT satid) AS satellites,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
FROM fix_archive GROUP BY year, month, day, hour

-- UTC instant, date and calendar parts of every distinct archived epoch second.
SELECT DISTINCT CAST(timestamp AS BIGINT) AS timestamp, to_timestamp(timestamp) AS datetime,
       CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(year(to_timestamp(timestamp) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(to_timestamp(timestamp) AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(to_timestamp(timestamp) AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour(to_timestamp(timestamp) AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM fix_archive WHERE timestamp IS NOT NULL

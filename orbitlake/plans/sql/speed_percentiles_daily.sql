-- Nearest-rank median and 95th percentile of speed per satellite and UTC day.
WITH s AS (
  SELECT satid, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, speed_km_s,
         row_number() OVER (PARTITION BY satid, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY speed_km_s) AS rn,
         count(*) OVER (PARTITION BY satid, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE)) AS n
  FROM fix_archive
  WHERE satid IS NOT NULL AND timestamp IS NOT NULL AND speed_km_s IS NOT NULL
    AND NOT isnan(speed_km_s))
SELECT satid, day, any_value(n) AS n,
       min(speed_km_s) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(speed_km_s) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95
FROM s GROUP BY satid, day

-- Speeds more than three population standard deviations from the satellite mean.
WITH u AS (
  SELECT * FROM fix_archive
  WHERE satid IS NOT NULL AND timestamp IS NOT NULL AND speed_km_s IS NOT NULL
    AND NOT isnan(speed_km_s)),
s AS (SELECT satid, avg(speed_km_s) AS m, stddev_pop(speed_km_s) AS sd FROM u GROUP BY satid)
SELECT u.satid, u.timestamp, u.speed_km_s, s.m AS mean_speed, s.sd AS std_speed,
       (u.speed_km_s - s.m) / s.sd AS z
FROM u JOIN s USING (satid)
WHERE s.sd > 0 AND abs(u.speed_km_s - s.m) > 3 * s.sd

-- Surface distance and seconds between consecutive distinct fixes, per later fix's UTC day.
WITH pts AS (
  SELECT satid, CAST(timestamp AS BIGINT) AS ts,
         min({'la': satlatitude, 'lo': satlongitude}) AS p
  FROM fix_archive
  WHERE satid IS NOT NULL AND timestamp IS NOT NULL AND satlatitude IS NOT NULL
    AND satlongitude IS NOT NULL AND NOT isnan(satlatitude) AND NOT isnan(satlongitude)
  GROUP BY satid, ts),
f AS (SELECT satid, ts, p.la AS lat, p.lo AS lon FROM pts),
l AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(ts) OVER w AS pts
  FROM f WINDOW w AS (PARTITION BY satid ORDER BY ts)),
d AS (
  SELECT *, pow(sin(radians(lat - plat) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2) AS h
  FROM l WHERE pts IS NOT NULL)
SELECT satid, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day,
       sum(6371.0 * 2 * asin(sqrt(CASE WHEN h IS NULL THEN NULL WHEN isnan(h) THEN h ELSE least(greatest(h, 0.0), 1.0) END))) AS distance_km,
       CAST(sum(ts - pts) AS BIGINT) AS seconds, count(*) AS pairs
FROM d GROUP BY satid, day

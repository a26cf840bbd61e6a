-- Least-squares altitude trend per satellite in km per day.
SELECT satid, count(*) AS n, avg(sataltitude) AS mean_altitude,
       CASE WHEN count(DISTINCT timestamp) >= 2
            THEN regr_slope(sataltitude, timestamp / 86400.0) END AS slope_km_per_day
FROM fix_archive
WHERE satid IS NOT NULL AND timestamp IS NOT NULL AND sataltitude IS NOT NULL
GROUP BY satid

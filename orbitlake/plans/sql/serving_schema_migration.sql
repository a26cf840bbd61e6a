-- The legacy positions rows after the speed column is added.
SELECT satid, timestamp, satname, datetime, satlatitude, satlongitude, sataltitude, eclipsed,
       CAST(NULL AS DOUBLE) AS speed_km_s
FROM (SELECT DISTINCT * FROM served_positions)

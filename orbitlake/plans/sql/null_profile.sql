-- NULL and NaN counts of every archive column.
SELECT 'satname' AS column_name, count(*) AS rows, count(*) - count(satname) AS nulls, 0 AS nans FROM fix_archive
UNION ALL SELECT 'satid', count(*), count(*) - count(satid), 0 FROM fix_archive
UNION ALL SELECT 'satlatitude', count(*), count(*) - count(satlatitude), count(*) FILTER (WHERE isnan(satlatitude)) FROM fix_archive
UNION ALL SELECT 'satlongitude', count(*), count(*) - count(satlongitude), count(*) FILTER (WHERE isnan(satlongitude)) FROM fix_archive
UNION ALL SELECT 'sataltitude', count(*), count(*) - count(sataltitude), count(*) FILTER (WHERE isnan(sataltitude)) FROM fix_archive
UNION ALL SELECT 'timestamp', count(*), count(*) - count(timestamp), 0 FROM fix_archive
UNION ALL SELECT 'eclipsed', count(*), count(*) - count(eclipsed), 0 FROM fix_archive
UNION ALL SELECT 'speed_km_s', count(*), count(*) - count(speed_km_s), count(*) FILTER (WHERE isnan(speed_km_s)) FROM fix_archive
UNION ALL SELECT 'datetime', count(*), count(*) - count(datetime), 0 FROM fix_archive
UNION ALL SELECT 'year', count(*), count(*) - count(year), 0 FROM fix_archive
UNION ALL SELECT 'month', count(*), count(*) - count(month), 0 FROM fix_archive
UNION ALL SELECT 'day', count(*), count(*) - count(day), 0 FROM fix_archive
UNION ALL SELECT 'hour', count(*), count(*) - count(hour), 0 FROM fix_archive

-- Served position keys that match no archive row.
SELECT s.satid, s.timestamp, s.satname, s.datetime
FROM served_positions s ANTI JOIN fix_archive a ON a.satid = s.satid AND a.timestamp = s.timestamp

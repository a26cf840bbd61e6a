-- The busiest served satellite's positions over its whole served span, in time order.
WITH b AS (
  SELECT satid, min(timestamp) AS lo, max(timestamp) AS hi FROM served_positions
  GROUP BY satid ORDER BY count(*) DESC, satid LIMIT 1)
SELECT s.* FROM served_positions s JOIN b ON s.satid = b.satid
WHERE s.timestamp BETWEEN b.lo AND b.hi ORDER BY s.timestamp

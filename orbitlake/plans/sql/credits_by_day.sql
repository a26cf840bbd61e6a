-- Daily API quota use from the envelopes' transaction counts.
WITH rec AS (
  SELECT "offset", "timestamp" AS broker_time, value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS v
  FROM feed_messages),
obj AS (
  SELECT *, coalesce(v IS NOT NULL AND json_type(v) = 'OBJECT', false) AS parsed FROM rec),
hdr AS (
  SELECT *, CASE WHEN parsed AND json_type(v, '$.info') = 'OBJECT' THEN json_extract(v, '$.info') END AS info
  FROM obj),
env AS (
  SELECT *,
    CASE WHEN json_type(info, '$.satname') = 'VARCHAR' THEN json_extract_string(info, '$.satname') END AS satname,
    CASE WHEN json_type(info, '$.satid') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(info, '$.satid') AS INTEGER) END AS satid,
    CASE WHEN json_type(info, '$.transactionscount') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(info, '$.transactionscount') AS INTEGER) END AS transactionscount,
    CASE WHEN parsed AND json_type(v, '$.positions') = 'ARRAY'
         THEN CAST(json_array_length(v, '$.positions') AS INTEGER) END AS n_positions
  FROM hdr),
el AS (
  SELECT *, unnest(range(n_positions)) AS pos FROM env WHERE n_positions > 0),
elj AS (
  SELECT *, json_extract(v, '$.positions[' || pos || ']') AS e FROM el),
fixes AS (
  SELECT "offset", CAST(pos AS INTEGER) AS pos, satname, satid,
    CASE WHEN json_type(e, '$.satlatitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract_string(e, '$.satlatitude') AS DOUBLE) END AS satlatitude,
    CASE WHEN json_type(e, '$.satlongitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract_string(e, '$.satlongitude') AS DOUBLE) END AS satlongitude,
    CASE WHEN json_type(e, '$.sataltitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract_string(e, '$.sataltitude') AS DOUBLE) END AS sataltitude,
    CASE WHEN json_type(e, '$.timestamp') IN ('UBIGINT', 'BIGINT')
              AND TRY_CAST(json_extract_string(e, '$.timestamp') AS BIGINT) BETWEEN -62135596800 AND 253402300799
         THEN TRY_CAST(json_extract_string(e, '$.timestamp') AS BIGINT) END AS "timestamp",
    CASE WHEN json_type(e, '$.eclipsed') = 'BOOLEAN'
         THEN CAST(json_extract_string(e, '$.eclipsed') AS BOOLEAN) END AS eclipsed,
    broker_time
  FROM elj)
SELECT CAST(broker_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS envelopes,
       max(transactionscount) AS max_transactions, 1000 - max(transactionscount) AS min_remaining,
       count(*) FILTER (WHERE transactionscount >= 1000) AS over_quota
FROM env WHERE transactionscount IS NOT NULL GROUP BY 1

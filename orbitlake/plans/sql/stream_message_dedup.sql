-- Earliest record of every distinct message value.
SELECT min("offset") AS "offset", arg_min("timestamp", "offset") AS "timestamp", value
FROM feed_messages GROUP BY value

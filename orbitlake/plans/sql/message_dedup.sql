-- One row per distinct message value: earliest offset, its broker time, copies.
SELECT min("offset") AS "offset", arg_min("timestamp", "offset") AS "timestamp", count(*) AS copies, value
FROM feed_messages GROUP BY value

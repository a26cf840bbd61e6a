-- API calls and mean response time per UTC hour and status.
SELECT date_trunc('hour', requested_at) AS hour, status, count(*) AS calls,
       avg(elapsed_ms) AS avg_elapsed_ms
FROM api_responses GROUP BY hour, status

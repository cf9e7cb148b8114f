-- uses: checked_requests
WITH totals AS (
    SELECT check_ts, count(request_id) AS requests, count(*) FILTER (is_error) AS errors
    FROM generate_series(TIMESTAMP '2024-03-15 00:01:00', TIMESTAMP '2024-03-15 12:00:00', INTERVAL 1 MINUTE) AS checks (check_ts)
    LEFT JOIN request_log ON request_ts::TIMESTAMP <= check_ts
    GROUP BY ALL
),
latency AS (SELECT check_ts, count(latency_ms) AS samples, avg(latency_ms) AS mean FROM checked_requests GROUP BY ALL)
SELECT
    check_ts,
    coalesce(samples, 0) AS samples,
    mean AS avg_latency_ms,
    coalesce(mean > 1000, false) AS latency_alert,
    requests,
    errors,
    if(requests = 0, 0, 100 * errors / requests) AS error_rate_percent,
    error_rate_percent > 1 AS error_alert
FROM totals LEFT JOIN latency USING (check_ts)

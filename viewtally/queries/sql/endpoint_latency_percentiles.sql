SELECT * EXCLUDE (sorted), sorted[ceil(len(sorted) * 50 / 100)::BIGINT] AS p50_ms,
       sorted[ceil(len(sorted) * 95 / 100)::BIGINT] AS p95_ms, sorted[ceil(len(sorted) * 99 / 100)::BIGINT] AS p99_ms
FROM (
    SELECT endpoint, date_trunc('hour', request_ts::TIMESTAMP) AS hour_start, count(*) AS requests,
           count(*) FILTER (is_error) AS errors, count(*) FILTER (latency_ms > 1000) AS slow,
           list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS sorted
    FROM request_log
    GROUP BY ALL
)

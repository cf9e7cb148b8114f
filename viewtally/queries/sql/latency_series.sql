SELECT date_trunc('minute', request_ts::TIMESTAMP) + to_minutes(step) AS point_ts, count(*) AS samples,
       avg(latency_ms) AS avg_latency_ms
FROM request_log, generate_series(1, 5) AS steps (step)
WHERE latency_ms IS NOT NULL
GROUP BY ALL

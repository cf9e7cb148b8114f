-- uses: checked_requests
SELECT check_ts, count(latency_ms) AS samples, avg(latency_ms) AS avg_latency_ms
FROM checked_requests
GROUP BY ALL
HAVING avg_latency_ms > 1000

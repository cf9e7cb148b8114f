-- uses: latency_alerts
SELECT min(check_ts) AS first_check, max(check_ts) AS last_check, count(*) AS minutes, max(avg_latency_ms) AS peak_latency_ms
FROM (SELECT *, check_ts - to_minutes(row_number() OVER (ORDER BY check_ts)) AS episode FROM latency_alerts)
GROUP BY episode

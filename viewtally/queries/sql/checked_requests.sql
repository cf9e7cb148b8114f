-- Every request once per whole minute whose check sees it.
SELECT *, date_trunc('minute', request_ts::TIMESTAMP) + to_minutes(step) AS check_ts
FROM request_log, generate_series(0, 5) AS steps (step)
WHERE request_ts::TIMESTAMP BETWEEN check_ts - INTERVAL 300 SECOND AND check_ts

-- The table arrivals once per sliding window that the row reaches in time. The period is the window's end.
SELECT *, date_trunc('minute', event_timestamp) + to_minutes(step) AS period
FROM arrivals, generate_series(1, 5) AS steps (step)
WHERE received_at < period + INTERVAL 60 SECOND

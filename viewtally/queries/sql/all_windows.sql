-- uses: flat_events
SELECT *, date_trunc('minute', event_timestamp) + to_minutes(step) AS period,
       received_at >= period + INTERVAL 60 SECOND AS missed
FROM flat_events, generate_series(1, 5) AS steps (step)

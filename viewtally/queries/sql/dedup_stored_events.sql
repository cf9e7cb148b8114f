-- uses: flat_events
SELECT * EXCLUDE (received_at, event_date, hour_start), min(received_at) AS received_at, count(*) AS copies
FROM flat_events
GROUP BY ALL

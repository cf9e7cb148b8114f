-- uses: flat_events
SELECT * EXCLUDE (received_at, event_date, hour_start)
FROM flat_events
WHERE event_timestamp BETWEEN '2024-03-14 23:00:00' AND '2024-03-15 00:00:00'

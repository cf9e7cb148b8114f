-- uses: flat_events
SELECT event_date, * EXCLUDE (received_at, event_date, hour_start) FROM flat_events

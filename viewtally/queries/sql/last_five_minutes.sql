-- uses: flat_events
SELECT *, 0 AS period FROM flat_events WHERE event_timestamp BETWEEN '2024-03-14 23:55:00' AND '2024-03-15 00:00:00'

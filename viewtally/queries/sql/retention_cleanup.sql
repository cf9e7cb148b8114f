-- uses: partition_events
SELECT * FROM partition_events WHERE event_timestamp >= '2024-03-08 03:30:00'

-- uses: flat_events
SELECT video_id, hour_start, count(*) AS deleted_events
FROM flat_events
WHERE event_timestamp < '2024-03-08 03:30:00'
GROUP BY ALL

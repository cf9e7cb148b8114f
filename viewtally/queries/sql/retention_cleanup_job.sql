-- uses: retention_cleanup
SELECT event_date, video_id, count(*) AS events, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM retention_cleanup
GROUP BY ALL

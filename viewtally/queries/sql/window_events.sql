-- uses: recent_event_buffer
SELECT video_id, count(*) AS events, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       list(payload ORDER BY event_timestamp, payload) AS payloads
FROM recent_event_buffer
GROUP BY ALL

-- uses: flat_events
SELECT event_date, event_type, count(*) AS events, count(DISTINCT video_id) AS videos,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM flat_events
GROUP BY ALL

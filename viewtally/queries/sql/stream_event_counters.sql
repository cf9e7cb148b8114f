-- uses: flat_events
SELECT
    video_id,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'like') AS likes,
    count(*) FILTER (event_type = 'comment') AS comments,
    count(*) FILTER (event_type = 'share') AS shares,
    coalesce(sum(watch_time) FILTER (event_type = 'view'), 0) AS watch_time,
    max(event_timestamp) AS last_event
FROM flat_events
GROUP BY ALL

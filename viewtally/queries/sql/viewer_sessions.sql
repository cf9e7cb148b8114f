-- uses: flat_events
WITH breaks AS (
    SELECT *, coalesce(event_timestamp > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
                                         + INTERVAL 1800 SECOND, true) AS begins
    FROM flat_events
    WHERE user_id <> ''
)
SELECT
    user_id,
    session_no::INT AS session_no,
    min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end,
    count(*) AS events,
    count(DISTINCT video_id) FILTER (event_type = 'view') AS videos,
    count(*) FILTER (event_type = 'like') AS likes,
    coalesce(sum(watch_time) FILTER (event_type = 'view'), 0) AS watch_time,
    first(video_id ORDER BY event_timestamp, video_id) AS entry_video
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS session_no FROM breaks)
GROUP BY ALL

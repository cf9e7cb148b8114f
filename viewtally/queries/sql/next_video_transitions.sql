WITH steps AS (
    SELECT user_id, video_id AS from_video, lead(video_id) OVER w AS to_video,
           epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp) AS pause
    FROM (SELECT DISTINCT user_id, event_timestamp, video_id FROM raw_events WHERE event_type = 'view' AND user_id <> '')
    WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, video_id)
)
SELECT from_video, to_video, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_video) AS probability
FROM steps
WHERE from_video <> to_video AND pause <= 1800000000
GROUP BY 1, 2

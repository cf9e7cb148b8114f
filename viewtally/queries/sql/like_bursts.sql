-- uses: flat_events
WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS video_likes,
           count(*) OVER (PARTITION BY user_id, video_id ORDER BY epoch_us(event_timestamp) RANGE 299999999 PRECEDING) AS recent
    FROM flat_events
    WHERE event_type = 'like'
)
SELECT user_id, video_id, max(recent) AS peak_likes, first(event_timestamp ORDER BY recent DESC, event_timestamp) AS peak_at,
       count(*) AS total_likes, count(*) / max(video_likes) AS like_share
FROM likes
WHERE user_id <> ''
GROUP BY ALL
HAVING peak_likes >= 10

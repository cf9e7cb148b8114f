WITH viewed AS (
    SELECT video_id, user_id, min(event_timestamp) AS view_ts FROM raw_events WHERE event_type = 'view' AND user_id <> '' GROUP BY ALL
),
liked AS (
    SELECT video_id, user_id, min(event_timestamp) AS like_ts
    FROM raw_events JOIN viewed USING (video_id, user_id)
    WHERE event_type = 'like' AND event_timestamp >= view_ts
    GROUP BY ALL
),
shared AS (
    SELECT video_id, user_id, min(event_timestamp) AS share_ts
    FROM raw_events JOIN liked USING (video_id, user_id)
    WHERE event_type = 'share' AND event_timestamp >= like_ts
    GROUP BY ALL
)
SELECT video_id, count(*) AS viewed, count(like_ts) AS liked, count(share_ts) AS shared,
       count(like_ts) / count(*) AS like_rate, if(count(like_ts) = 0, 0, count(share_ts) / count(like_ts)) AS share_rate
FROM viewed LEFT JOIN liked USING (video_id, user_id) LEFT JOIN shared USING (video_id, user_id)
GROUP BY ALL

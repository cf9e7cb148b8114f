-- uses: flat_events
WITH reactions AS (
    SELECT DISTINCT user_id, video_id, event_type, event_timestamp
    FROM flat_events
    WHERE event_type IN ('like', 'comment', 'share') AND user_id <> ''
),
views AS (
    SELECT user_id, video_id, event_timestamp AS view_ts, min(referrer) AS view_referrer
    FROM flat_events
    WHERE event_type = 'view'
    GROUP BY ALL
)
SELECT r.*, view_ts, (epoch_us(event_timestamp) - epoch_us(view_ts)) / 1e6 AS seconds_after, view_referrer
FROM reactions r ASOF LEFT JOIN views v ON v.user_id = r.user_id AND v.video_id = r.video_id AND event_timestamp >= view_ts

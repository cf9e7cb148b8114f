-- uses: flat_events
WITH visits AS (SELECT DISTINCT video_id, hour_start, user_id FROM flat_events WHERE event_type = 'view' AND user_id IS NOT NULL)
SELECT h.video_id, h.hour_start, count(*) FILTER (v.hour_start = h.hour_start) AS hour_viewers,
       count(DISTINCT user_id) AS day_viewers
FROM (SELECT DISTINCT video_id, hour_start FROM visits) h
JOIN visits v ON v.video_id = h.video_id AND v.hour_start BETWEEN h.hour_start - INTERVAL 23 HOUR AND h.hour_start
GROUP BY 1, 2

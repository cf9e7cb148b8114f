-- uses: flat_events
SELECT *, hour_start AS period, coalesce(user_id IN (
    SELECT user_id FROM flat_events WHERE event_type = 'like' AND user_id <> '' GROUP BY user_id, video_id HAVING count(*) >= 10
), false) AS erased
FROM flat_events

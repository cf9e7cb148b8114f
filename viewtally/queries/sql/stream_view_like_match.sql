-- uses: flat_events
SELECT v.user_id, v.video_id, v.event_timestamp AS view_ts, min(l.event_timestamp) AS like_ts
FROM flat_events v
LEFT JOIN (SELECT * FROM flat_events WHERE event_type = 'like') l
    ON l.user_id = v.user_id AND l.video_id = v.video_id
    AND l.event_timestamp BETWEEN v.event_timestamp AND v.event_timestamp + INTERVAL 300 SECOND
WHERE v.event_type = 'view' AND v.user_id <> ''
GROUP BY ALL

-- uses: checked_messages, valid_events, flat_events
WITH missing AS (
    SELECT * EXCLUDE (message_id) FROM valid_events
    EXCEPT
    SELECT * EXCLUDE (received_at, event_date, hour_start) FROM flat_events
),
carried AS (
    SELECT min(message_id) AS message_id, valid_events.* EXCLUDE (message_id),
           min(publish_time)::TIMESTAMP AS received_at
    FROM valid_events JOIN event_messages USING (message_id)
    GROUP BY ALL
)
SELECT c.*
FROM carried c JOIN missing m USING (video_id, event_timestamp, event_type)
WHERE (c.user_id, c.watch_time, c.country_code, c.device_type, c.playback_quality, c.browser, c.os, c.referrer)
    IS NOT DISTINCT FROM
    (m.user_id, m.watch_time, m.country_code, m.device_type, m.playback_quality, m.browser, m.os, m.referrer)

-- uses: checked_messages
WITH buffered AS (
    SELECT DISTINCT ON (text) * FROM checked_messages WHERE error IS NULL AND event_timestamp > '2024-03-15 11:57:00'
)
SELECT video_id, count(text) OVER (PARTITION BY video_id ORDER BY event_timestamp, text) AS position, event_timestamp,
       event_type, user_id, watch_time, country_code, device_type, playback_quality, browser, os, referrer
FROM (SELECT DISTINCT video_id FROM request_log WHERE endpoint = 'current' AND video_id IS NOT NULL)
LEFT JOIN buffered USING (video_id)

-- uses: checked_messages
SELECT message_id, video_id, event_timestamp, event_type, user_id, watch_time, country_code,
       device_type, playback_quality, browser, os, referrer
FROM checked_messages
WHERE error IS NULL

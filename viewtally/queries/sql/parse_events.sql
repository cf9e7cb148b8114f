-- uses: checked_messages
SELECT message_id, doc IS NOT NULL AS well_formed, video_id, try_cast(seconds AS BIGINT) AS event_timestamp,
       event_type, user_id, watch_time, country_code, device_type, playback_quality, browser, os, referrer
FROM checked_messages

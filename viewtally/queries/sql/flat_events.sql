-- The stored events with flat metadata, plain UTC timestamps, and their day and hour.
SELECT
    video_id, event_timestamp::TIMESTAMP AS event_timestamp, event_type, user_id, watch_time, country_code,
    device_type, playback_quality, metadata.browser, metadata.os, metadata.referrer,
    received_at::TIMESTAMP AS received_at,
    event_timestamp::DATE AS event_date,
    date_trunc('hour', event_timestamp::TIMESTAMP) AS hour_start
FROM raw_events

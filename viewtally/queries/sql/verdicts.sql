-- uses: document_fields
-- The first error of every document under the current event schema and under the proposed one.
SELECT
    document_fields.*,
    proposed,
    CASE
        WHEN json_type(doc) <> 'OBJECT' THEN 'type:$'
        WHEN NOT json_exists(doc, '$.video_id') THEN 'required:video_id'
        WHEN NOT json_exists(doc, '$.event_timestamp') THEN 'required:event_timestamp'
        WHEN NOT json_exists(doc, '$.event_type') THEN 'required:event_type'
        WHEN proposed AND NOT json_exists(doc, '$.user_id') THEN 'required:user_id'
        WHEN video_id IS NULL THEN 'type:video_id'
        WHEN NOT regexp_full_match(video_id, '[a-zA-Z0-9_-]{11}\n?') THEN 'pattern:video_id'
        WHEN seconds IS NULL THEN 'type:event_timestamp'
        WHEN seconds::DOUBLE < 0 THEN 'minimum:event_timestamp'
        WHEN seconds::DOUBLE > 253402300799 THEN 'range:event_timestamp'
        WHEN event_type IS NULL THEN 'type:event_type'
        WHEN event_type NOT IN ('view', 'like', 'comment', 'share')
            AND NOT (proposed AND event_type = 'subscribe') THEN 'enum:event_type'
        WHEN json_exists(doc, '$.user_id') AND user_id IS NULL THEN 'type:user_id'
        WHEN json_exists(doc, '$.watch_time') AND watch_time IS NULL THEN 'type:watch_time'
        WHEN watch_time < if(proposed, 1, 0) THEN 'minimum:watch_time'
        WHEN json_exists(doc, '$.country_code') AND country_code IS NULL THEN 'type:country_code'
        WHEN NOT regexp_full_match(country_code, '[A-Z]{2}\n?') THEN 'pattern:country_code'
        WHEN json_exists(doc, '$.device_type') AND device_type IS NULL THEN 'type:device_type'
        WHEN device_type NOT IN ('mobile', 'desktop', 'tablet', 'tv', 'other')
            AND NOT (proposed AND device_type = 'console') THEN 'enum:device_type'
        WHEN json_exists(doc, '$.playback_quality') AND playback_quality IS NULL THEN 'type:playback_quality'
        WHEN playback_quality NOT IN ('144p', '240p', '360p', '480p', '720p', '1080p', '1440p', '2160p')
            THEN 'enum:playback_quality'
        WHEN json_type(doc, '$.metadata') <> 'OBJECT' THEN 'type:metadata'
        WHEN json_exists(doc, '$.metadata.browser') AND browser IS NULL THEN 'type:metadata.browser'
        WHEN json_exists(doc, '$.metadata.os') AND os IS NULL THEN 'type:metadata.os'
        WHEN json_exists(doc, '$.metadata.referrer') AND referrer IS NULL THEN 'type:metadata.referrer'
    END AS error,
    CASE WHEN error IS NULL THEN make_timestamp(seconds::DOUBLE::BIGINT * 1000000) END AS event_timestamp
FROM document_fields, unnest([false, true]) AS versions (proposed)

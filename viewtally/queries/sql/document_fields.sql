-- The fields of every documents.doc that have the right JSON type.
SELECT
    *,
    CASE WHEN json_type(doc, '$.video_id') = 'VARCHAR' THEN doc ->> '$.video_id' END AS video_id,
    CASE WHEN json_type(doc, '$.event_timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND try_cast(doc ->> '$.event_timestamp' AS DOUBLE) % 1 = 0
         THEN doc ->> '$.event_timestamp' END AS seconds,
    CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' THEN doc ->> '$.event_type' END AS event_type,
    CASE WHEN json_type(doc, '$.user_id') = 'VARCHAR' THEN doc ->> '$.user_id' END AS user_id,
    CASE WHEN json_type(doc, '$.watch_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(doc ->> '$.watch_time' AS DOUBLE) END AS watch_time,
    CASE WHEN json_type(doc, '$.country_code') = 'VARCHAR' THEN doc ->> '$.country_code' END AS country_code,
    CASE WHEN json_type(doc, '$.device_type') = 'VARCHAR' THEN doc ->> '$.device_type' END AS device_type,
    CASE WHEN json_type(doc, '$.playback_quality') = 'VARCHAR' THEN doc ->> '$.playback_quality' END AS playback_quality,
    CASE WHEN json_type(doc, '$.metadata.browser') = 'VARCHAR' THEN doc ->> '$.metadata.browser' END AS browser,
    CASE WHEN json_type(doc, '$.metadata.os') = 'VARCHAR' THEN doc ->> '$.metadata.os' END AS os,
    CASE WHEN json_type(doc, '$.metadata.referrer') = 'VARCHAR' THEN doc ->> '$.metadata.referrer' END AS referrer
FROM documents

-- uses: message_texts as texts, well_formed
WITH objects AS (
    SELECT DISTINCT message_id, publish_time::TIMESTAMP AS seen, doc
    FROM texts JOIN well_formed USING (text)
    WHERE json_type(doc) = 'OBJECT'
),
fields AS (
    SELECT 'event' AS scope, seen, f.key, f.type,
           f.key IN ('video_id', 'event_timestamp', 'event_type', 'user_id', 'watch_time', 'country_code',
                     'device_type', 'playback_quality', 'metadata') AS known
    FROM objects, json_each(doc) AS f
    UNION ALL
    SELECT 'metadata', seen, f.key, f.type, f.key IN ('browser', 'os', 'referrer')
    FROM objects, json_each(doc -> '$.metadata') AS f
    WHERE json_type(doc, '$.metadata') = 'OBJECT'
)
SELECT
    scope,
    key AS field,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(type) END AS json_type,
    known,
    count(*) AS messages,
    min(seen) AS first_seen,
    max(seen) AS last_seen
FROM fields
GROUP BY ALL

-- uses: message_texts as texts, well_formed
-- Every well-formed text as it came and as repaired. Merging a document into an empty object drops
-- its nulls. A required field that holds null becomes false instead, which fails the same check.
WITH letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big, 'abcdefghijklmnopqrstuvwxyz' AS small),
mended AS (
    SELECT text, json_merge_patch('{}', json_group_object(f.key, CASE
        WHEN f.type = 'NULL' AND f.key IN ('video_id', 'event_timestamp', 'event_type') THEN to_json(false)
        WHEN f.type = 'VARCHAR' AND f.key IN ('event_type', 'device_type')
            THEN to_json(translate(f.value ->> '$', big, small))
        WHEN f.type = 'VARCHAR' AND f.key = 'country_code' THEN to_json(translate(f.value ->> '$', small, big))
        WHEN f.type IN ('UBIGINT', 'DOUBLE') AND f.key = 'event_timestamp'
            AND try_cast(f.value AS DOUBLE) % 1 = 0 AND try_cast(f.value AS DOUBLE) > 253402300799
            THEN to_json(floor(f.value::DOUBLE / 1000))
        ELSE f.value
    END)) AS doc
    FROM well_formed, letters, json_each(well_formed.doc) AS f
    WHERE json_type(well_formed.doc) = 'OBJECT'
    GROUP BY text
)
SELECT text, doc, false AS repaired FROM well_formed
UNION ALL
SELECT text, coalesce(mended.doc, well_formed.doc), true FROM well_formed LEFT JOIN mended USING (text)

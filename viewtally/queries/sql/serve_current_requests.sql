-- uses: store_versions
SELECT request_id, r.video_id, valid_from IS NOT NULL AS found,
       if(valid_from IS NULL, NULL, coalesce(COLUMNS(v.* EXCLUDE (video_id, expires_at, valid_from, valid_to)), 0))
FROM request_log r
LEFT JOIN store_versions v
    ON v.video_id = r.video_id AND request_ts::TIMESTAMP >= valid_from AND request_ts::TIMESTAMP < valid_to
WHERE endpoint = 'current'

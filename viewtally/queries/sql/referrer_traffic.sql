-- uses: flat_events
WITH views AS (
    SELECT *, translate(trim(referrer, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM flat_events
    WHERE event_type = 'view'
)
SELECT
    coalesce(nullif(CASE WHEN plain LIKE 'http://%' OR plain LIKE 'https://%'
                         THEN regexp_replace(regexp_extract(plain, '//([^/:?#]*)', 1), '^www\.', '')
                         ELSE plain END, ''), '(none)') AS source,
    count(*) AS plays,
    count(DISTINCT user_id) AS viewers,
    count(DISTINCT video_id) AS videos,
    coalesce(sum(watch_time), 0) AS watch_time,
    count(*) / (SELECT count(*) FROM views) AS share
FROM views
GROUP BY 1

WITH RECURSIVE likes AS (
    SELECT DISTINCT user_id, video_id, date_trunc('minute', event_timestamp::TIMESTAMP) AS minute
    FROM raw_events
    WHERE event_type = 'like' AND user_id <> ''
),
links AS (
    SELECT a.user_id, b.user_id AS partner
    FROM likes a JOIN likes b USING (video_id, minute)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL
    HAVING count(DISTINCT video_id) >= 3
),
reach AS (
    SELECT user_id, partner FROM links
    UNION
    SELECT reach.user_id, links.partner FROM reach JOIN links ON links.user_id = reach.partner
)
SELECT *
FROM (SELECT user_id, min(partner) AS ring_id, count(*) AS ring_size FROM reach GROUP BY ALL)
JOIN (SELECT user_id, count(*) AS links FROM links GROUP BY ALL) USING (user_id)

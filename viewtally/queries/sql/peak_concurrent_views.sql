-- uses: flat_events
WITH plays AS (SELECT * FROM flat_events WHERE event_type = 'view' AND watch_time > 0),
depths AS (
    SELECT *, sum(step) OVER (PARTITION BY video_id ORDER BY micros) AS depth
    FROM (
        SELECT video_id, event_timestamp, epoch_us(event_timestamp)::HUGEINT AS micros, 1 AS step FROM plays
        UNION ALL
        SELECT video_id, NULL, epoch_us(event_timestamp) + ceil(least(watch_time, 1e30))::HUGEINT * 1000000, -1 FROM plays
    )
)
SELECT video_id, count(*) AS plays, max(depth)::BIGINT AS peak,
       first(event_timestamp ORDER BY depth DESC, event_timestamp) AS peak_at
FROM depths
WHERE step = 1
GROUP BY ALL

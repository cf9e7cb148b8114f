SELECT video_id, dimension, name, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY video_id, dimension) AS share
FROM (
    SELECT video_id, 'device' AS dimension, device_type AS name FROM raw_events
    UNION ALL
    SELECT video_id, 'quality', playback_quality FROM raw_events
)
WHERE name IS NOT NULL
GROUP BY 1, 2, 3

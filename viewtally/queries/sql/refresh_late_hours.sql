-- uses: hourly_metrics
SELECT *
FROM (
    SELECT video_id, hour_start,
           CASE WHEN min(received_at) >= '2024-03-14' THEN 'inserted'
                WHEN max(received_at) < '2024-03-14' THEN 'kept' ELSE 'updated' END AS action
    FROM flat_events
    GROUP BY ALL
)
JOIN hourly_metrics USING (video_id, hour_start)

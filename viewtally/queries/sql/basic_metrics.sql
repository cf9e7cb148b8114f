-- uses: current_metrics
SELECT DISTINCT r.video_id, c.video_id IS NOT NULL AS found, views, likes, watch_time
FROM request_log r LEFT JOIN current_metrics c ON c.video_id = r.video_id
WHERE endpoint = 'current' AND r.video_id IS NOT NULL

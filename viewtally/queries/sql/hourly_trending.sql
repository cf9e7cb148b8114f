-- uses: hourly_metrics
WITH charts AS (
    SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY engagement_rate DESC, video_id))::INT AS rank,
           video_id, unique_views, likes, engagement_rate
    FROM hourly_metrics
    QUALIFY rank <= 10
)
SELECT c.*, p.rank AS previous_rank
FROM charts c LEFT JOIN charts p ON p.video_id = c.video_id AND p.hour_start = c.hour_start - INTERVAL 1 HOUR

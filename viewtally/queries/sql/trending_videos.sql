-- uses: current_metrics
SELECT (row_number() OVER (ORDER BY engagement_rate DESC, video_id))::INT AS rank, video_id, views, likes, engagement_rate
FROM current_metrics
QUALIFY rank <= 10

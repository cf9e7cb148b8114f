-- uses: flat_events as arrivals, in_windows as measured, standard_metrics
SELECT period AS window_end,
       (row_number() OVER (PARTITION BY period ORDER BY engagement_rate DESC, video_id))::INT AS rank,
       video_id, unique_views AS views, likes, engagement_rate
FROM standard_metrics
QUALIFY rank <= 10

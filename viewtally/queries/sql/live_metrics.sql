-- uses: valid_arrivals as arrivals, in_windows as measured, standard_metrics
SELECT * RENAME (period AS window_end, unique_views AS views, total_watch_time AS watch_time),
       period + INTERVAL 3600 SECOND AS expires_at
FROM standard_metrics
WHERE period + INTERVAL 60 SECOND <= '2024-03-15 12:00:00'
QUALIFY period = max(period) OVER (PARTITION BY video_id)

-- uses: valid_arrivals as arrivals, in_windows as measured, standard_metrics
SELECT * RENAME (period AS op_ts, unique_views AS views, total_watch_time AS watch_time)
FROM standard_metrics
WHERE period + INTERVAL 60 SECOND <= '2024-03-15 12:00:00'

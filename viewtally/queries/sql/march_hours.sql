-- uses: all_events_by_hour as measured, standard_metrics
SELECT video_id AS answer, * FROM standard_metrics WHERE period BETWEEN '2024-03-01 00:00:00' AND '2024-03-15 12:00:00'

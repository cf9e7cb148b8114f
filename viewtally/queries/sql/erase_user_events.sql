-- uses: unerased_events as measured, standard_metrics
SELECT video_id, period AS hour_start, if(likes IS NULL, 'deleted', 'restated') AS action, erased_events,
       unique_views, likes, total_watch_time, unique_users, countries_reached, engagement_rate, avg_watch_time
FROM (SELECT video_id, period, count(*) AS erased_events FROM erasure_marks WHERE erased GROUP BY ALL)
LEFT JOIN standard_metrics USING (video_id, period)

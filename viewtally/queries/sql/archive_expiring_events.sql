-- uses: expiring_hours, hourly_metrics, compact_hourly_history
SELECT video_id, hour_start, action, deleted_events, unique_views, likes, total_watch_time, unique_users,
       countries_reached, engagement_rate, avg_watch_time
FROM expiring_hours JOIN (
    SELECT *, 'kept' AS action FROM compact_hourly_history
    UNION ALL BY NAME
    SELECT *, 'archived' AS action FROM hourly_metrics ANTI JOIN compact_hourly_history USING (video_id, hour_start)
) USING (video_id, hour_start)

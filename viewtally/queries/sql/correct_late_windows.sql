-- uses: all_windows as measured, standard_metrics
WITH published AS (
    SELECT video_id, period, count(*) FILTER (missed) AS missed_events,
           if(bool_and(missed), NULL, count(DISTINCT user_id) FILTER (NOT missed AND event_type = 'view')) AS published_views,
           if(bool_and(missed), NULL, count(*) FILTER (NOT missed AND event_type = 'like')) AS published_likes
    FROM measured
    GROUP BY ALL
)
SELECT video_id, period AS window_end, missed_events, published_views, published_likes,
       if(published_views = 0, 0, published_likes / published_views) AS published_engagement_rate,
       unique_views AS views, likes, total_watch_time AS watch_time, unique_users, countries_reached,
       engagement_rate, avg_watch_time
FROM published JOIN standard_metrics USING (video_id, period)
WHERE missed_events > 0

-- The standard metrics of the events in the table measured, per video_id and period.
SELECT
    *,
    if(unique_views = 0, 0, likes / unique_views) AS engagement_rate,
    if(unique_views = 0, 0, total_watch_time / unique_views) AS avg_watch_time
FROM (
    SELECT
        video_id,
        period,
        count(DISTINCT user_id) FILTER (event_type = 'view') AS unique_views,
        count(*) FILTER (event_type = 'like') AS likes,
        sum(if(event_type = 'view', watch_time, 0)) AS total_watch_time,
        count(DISTINCT user_id) AS unique_users,
        count(DISTINCT country_code) AS countries_reached
    FROM measured
    GROUP BY ALL
)

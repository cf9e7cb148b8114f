-- uses: flat_events
SELECT
    grouping(event_date, country_code, device_type)::INT AS level,
    event_date,
    country_code,
    device_type,
    count(*) FILTER (event_type = 'view') AS plays,
    count(*) FILTER (event_type = 'like') AS likes,
    count(*) FILTER (event_type = 'comment') AS comments,
    count(*) FILTER (event_type = 'share') AS shares,
    count(DISTINCT user_id) FILTER (event_type = 'view') AS unique_views,
    count(DISTINCT video_id) AS videos,
    coalesce(sum(watch_time) FILTER (event_type = 'view'), 0) AS total_watch_time,
    if(unique_views = 0, 0, likes / unique_views) AS engagement_rate
FROM flat_events
GROUP BY CUBE (event_date, country_code, device_type)
HAVING count(*) > 0

-- uses: flat_events
WITH runs AS (
    SELECT *, hour_start + INTERVAL 1 HOUR AS run_ts FROM flat_events
    UNION ALL
    SELECT *, hour_start FROM flat_events WHERE event_timestamp = hour_start
)
SELECT
    video_id,
    run_ts,
    count(DISTINCT [user_id]) FILTER (event_type = 'view') AS unique_views,
    count(*) FILTER (event_type = 'like') AS likes,
    coalesce(sum(watch_time) FILTER (event_type = 'view'), 0) AS total_watch_time,
    count(DISTINCT [user_id]) AS unique_users,
    count(DISTINCT [country_code]) AS countries_reached,
    if(unique_views = 0, 0, likes / unique_views) AS engagement_rate,
    coalesce([{'name': e.key, 'events': e.value::BIGINT} FOR e IN map_entries(histogram(device_type))], [])
        AS device_breakdown,
    coalesce([{'name': e.key, 'events': e.value::BIGINT} FOR e IN map_entries(histogram(playback_quality))], [])
        AS quality_breakdown
FROM runs
GROUP BY 1, 2

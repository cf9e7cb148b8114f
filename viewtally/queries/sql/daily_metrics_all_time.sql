-- uses: compact_hourly_history, hourly_metrics
SELECT video_id, hour_start::DATE AS event_date, source, count(*) AS hours, sum(unique_views)::BIGINT AS views,
       sum(likes)::BIGINT AS likes, sum(coalesce(total_watch_time, 0)) AS watch_time
FROM (
    SELECT *, 'history' AS source FROM compact_hourly_history WHERE hour_start < '2024-03-01'
    UNION ALL BY NAME
    SELECT *, 'events' AS source FROM hourly_metrics WHERE hour_start >= '2024-03-01'
)
GROUP BY ALL

-- uses: flat_events
SELECT
    video_id,
    date_trunc('minute', event_timestamp) + to_minutes(step) AS window_end,
    count(*) AS events,
    count(*) FILTER (event_type = 'view') AS plays,
    count(*) FILTER (event_type = 'like') AS likes,
    coalesce(sum(watch_time) FILTER (event_type = 'view'), 0) AS watch_time,
    CASE WHEN received_at >= window_end + INTERVAL 60 SECOND THEN 'missed'
         WHEN window_end + INTERVAL 60 SECOND <= '2024-03-15' THEN 'closed' ELSE 'open' END AS state
FROM flat_events, generate_series(1, 5) AS steps (step)
GROUP BY ALL

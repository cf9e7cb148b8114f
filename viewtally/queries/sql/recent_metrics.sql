-- uses: flat_events
SELECT video_id, count(DISTINCT user_id) AS unique_viewers, count(*) FILTER (event_type = 'like') AS likes,
       sum(watch_time) AS total_watch_time, count(DISTINCT country_code) AS countries_reached
FROM flat_events
WHERE event_timestamp BETWEEN '2024-03-14 23:55:00' AND '2024-03-15 00:00:00'
GROUP BY ALL

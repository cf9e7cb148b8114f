-- uses: flat_events
SELECT event_date,
       count(DISTINCT if(received_at < '2024-03-14 12:00:00' AND event_date < '2024-03-14', 'merged',
                         date_trunc('hour', received_at)::VARCHAR)) OVER (PARTITION BY event_date) AS day_loads,
       * EXCLUDE (event_date, hour_start)
FROM flat_events

-- uses: flat_events
WITH visits AS (SELECT DISTINCT video_id, event_date, user_id FROM flat_events WHERE event_type = 'view' AND user_id <> '')
SELECT video_id, day AS event_date, count(*) FILTER (first_day = day) AS new_viewers,
       count(*) FILTER (first_day < day AND last_day = day) AS returning_viewers, count(*) AS total_viewers
FROM (
    SELECT d.video_id, day, user_id, min(event_date) AS first_day, max(event_date) AS last_day
    FROM (SELECT DISTINCT video_id, event_date AS day FROM visits) d
    JOIN visits v ON v.video_id = d.video_id AND event_date <= day
    GROUP BY ALL
)
GROUP BY 1, 2

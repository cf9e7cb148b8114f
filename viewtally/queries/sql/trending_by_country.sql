-- uses: flat_events
WITH views AS (SELECT * FROM flat_events WHERE event_type = 'view' AND country_code IS NOT NULL AND user_id IS NOT NULL)
SELECT event_date, country_code,
       (row_number() OVER (PARTITION BY event_date, country_code ORDER BY viewers DESC, video_id))::INT AS rank,
       video_id, viewers, viewers / everyone AS reach
FROM (SELECT event_date, country_code, video_id, count(DISTINCT user_id) AS viewers FROM views GROUP BY ALL)
JOIN (SELECT event_date, country_code, count(DISTINCT user_id) AS everyone FROM views GROUP BY ALL)
    USING (event_date, country_code)
QUALIFY rank <= 10

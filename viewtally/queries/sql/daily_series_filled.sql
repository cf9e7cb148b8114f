-- uses: compact_hourly_history
WITH days AS (
    SELECT video_id, unnest(generate_series(min(hour_start)::DATE, max(hour_start)::DATE, INTERVAL 1 DAY))::DATE AS event_date
    FROM compact_hourly_history
    GROUP BY video_id
),
series AS (
    SELECT d.video_id, event_date, coalesce(sum(unique_views), 0)::BIGINT AS views, coalesce(sum(likes), 0)::BIGINT AS likes
    FROM days d LEFT JOIN compact_hourly_history h ON h.video_id = d.video_id AND hour_start::DATE = event_date
    GROUP BY ALL
)
SELECT *, (sum(views) OVER w)::BIGINT AS total_views, avg(views) OVER (w ROWS 6 PRECEDING) AS avg_views_7d,
       views - lag(views) OVER w AS views_change
FROM series
WINDOW w AS (PARTITION BY video_id ORDER BY event_date)

-- uses: compact_hourly_history
WITH stored AS (
    SELECT date_trunc('hour', hour_start::TIMESTAMP) AS hour, count(*) AS n, count(DISTINCT video_id) AS videos,
           count(DISTINCT written_at) AS runs, sum(unique_views) AS all_views
    FROM hourly_history
    GROUP BY ALL
),
newest AS (SELECT date_trunc('hour', hour_start) AS hour, sum(unique_views) AS views FROM compact_hourly_history GROUP BY ALL)
SELECT
    hour AS hour_start,
    CASE WHEN n IS NULL THEN 'missing' WHEN n > videos THEN 'repeated' ELSE 'ok' END AS status,
    coalesce(n, 0) AS stored_rows,
    coalesce(videos, 0) AS videos,
    coalesce(runs, 0) AS runs,
    coalesce(all_views - views, 0)::BIGINT AS surplus_views
FROM stored
JOIN newest USING (hour)
FULL JOIN range(TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-01', INTERVAL 1 HOUR) AS february (hour) USING (hour)

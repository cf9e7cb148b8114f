-- uses: flat_events
WITH hours AS (SELECT video_id, hour_start, count(*) AS plays FROM flat_events WHERE event_type = 'view' GROUP BY ALL),
baselines AS (
    SELECT h.video_id, h.hour_start, h.plays, coalesce(b.plays, 0) AS earlier
    FROM (SELECT *, hour_start - to_hours(unnest(generate_series(1, 24))) AS past FROM hours WHERE plays >= 10) h
    LEFT JOIN hours b ON b.video_id = h.video_id AND b.hour_start = past
)
SELECT video_id, hour_start, plays, avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_stddev
FROM baselines
GROUP BY ALL
HAVING plays > baseline_mean + 3 * baseline_stddev + 1e-9

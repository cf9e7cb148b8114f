WITH updates AS (
    SELECT video_id, arg_max(COLUMNS(* EXCLUDE (seq, video_id, op_ts, op, ttl_seconds)), (op_ts, seq))
    FROM metric_changes
    WHERE op = 'set'
      AND coalesce(views, likes, watch_time, unique_users, countries_reached, engagement_rate, avg_watch_time) IS NOT NULL
    GROUP BY video_id
)
SELECT
    video_id,
    CASE WHEN s.video_id IS NULL THEN 'inserted' WHEN u.video_id IS NULL THEN 'kept' ELSE 'updated' END AS action,
    coalesce(u.views, s.views) AS views,
    coalesce(u.likes, s.likes) AS likes,
    coalesce(u.watch_time, s.watch_time) AS watch_time,
    coalesce(u.unique_users, s.unique_users) AS unique_users,
    coalesce(u.countries_reached, s.countries_reached) AS countries_reached,
    coalesce(u.engagement_rate, s.engagement_rate) AS engagement_rate,
    coalesce(u.avg_watch_time, s.avg_watch_time) AS avg_watch_time
FROM metrics_snapshot s FULL JOIN updates u USING (video_id)

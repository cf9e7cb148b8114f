-- The changes that write a metric, with the expiry that a set gives.
SELECT
    video_id, op_ts::TIMESTAMP AS op_ts, seq, op, views, likes, watch_time, unique_users, countries_reached,
    if(op = 'set', engagement_rate, NULL) AS engagement_rate,
    if(op = 'set', avg_watch_time, NULL) AS avg_watch_time,
    if(op = 'set', op_ts::TIMESTAMP + to_seconds(coalesce(nullif(ttl_seconds, 0), 3600)), NULL) AS expires_at
FROM metric_changes
WHERE op IN ('set', 'incr') AND coalesce(views, likes, watch_time, unique_users, countries_reached) IS NOT NULL
   OR op = 'set' AND coalesce(engagement_rate, avg_watch_time) IS NOT NULL

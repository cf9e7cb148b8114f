WITH counted AS (
    SELECT
        video_id,
        if(count(views) FILTER (op = 'set') OVER later = 0, views, 0) AS views,
        if(count(likes) FILTER (op = 'set') OVER later = 0, likes, 0) AS likes,
        if(count(watch_time) FILTER (op = 'set') OVER later = 0, watch_time, 0) AS watch_time,
        if(count(unique_users) FILTER (op = 'set') OVER later = 0, unique_users, 0) AS unique_users,
        if(count(countries_reached) FILTER (op = 'set') OVER later = 0, countries_reached, 0) AS countries_reached
    FROM metric_changes
    WHERE op IN ('set', 'incr')
    WINDOW later AS (PARTITION BY video_id ORDER BY op_ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT
    video_id,
    coalesce(sum(views), 0)::BIGINT AS views,
    coalesce(sum(likes), 0)::BIGINT AS likes,
    coalesce(sum(watch_time), 0) AS watch_time,
    coalesce(sum(unique_users), 0)::BIGINT AS unique_users,
    coalesce(sum(countries_reached), 0)::BIGINT AS countries_reached
FROM counted
GROUP BY ALL

-- uses: snapshot_and_writes as writes, lives
-- Every version of every stored row, which holds from valid_from to just before valid_to.
WITH runs AS (
    SELECT
        *,
        count(views) FILTER (op = 'set') OVER w AS views_run,
        count(likes) FILTER (op = 'set') OVER w AS likes_run,
        count(watch_time) FILTER (op = 'set') OVER w AS watch_run,
        count(unique_users) FILTER (op = 'set') OVER w AS users_run,
        count(countries_reached) FILTER (op = 'set') OVER w AS countries_run
    FROM lives
    WINDOW w AS (PARTITION BY video_id ORDER BY op_ts, seq)
)
SELECT
    video_id,
    (sum(views) OVER (PARTITION BY video_id, life, views_run ORDER BY op_ts, seq))::BIGINT AS views,
    (sum(likes) OVER (PARTITION BY video_id, life, likes_run ORDER BY op_ts, seq))::BIGINT AS likes,
    sum(watch_time) OVER (PARTITION BY video_id, life, watch_run ORDER BY op_ts, seq) AS watch_time,
    (sum(unique_users) OVER (PARTITION BY video_id, life, users_run ORDER BY op_ts, seq))::BIGINT AS unique_users,
    (sum(countries_reached) OVER (PARTITION BY video_id, life, countries_run ORDER BY op_ts, seq))::BIGINT
        AS countries_reached,
    last_value(engagement_rate IGNORE NULLS) OVER w AS engagement_rate,
    last_value(avg_watch_time IGNORE NULLS) OVER w AS avg_watch_time,
    last_value(expires_at IGNORE NULLS) OVER w AS expires_at,
    op_ts AS valid_from,
    least(
        last_value(expires_at IGNORE NULLS) OVER w,
        lead(op_ts, 1, TIMESTAMP 'infinity') OVER (PARTITION BY video_id ORDER BY op_ts, seq)
    ) AS valid_to
FROM runs
WINDOW w AS (PARTITION BY video_id, life ORDER BY op_ts, seq)

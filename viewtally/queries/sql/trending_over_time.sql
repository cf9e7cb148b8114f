-- uses: store_versions
SELECT
    check_ts,
    (row_number() OVER (PARTITION BY check_ts ORDER BY coalesce(engagement_rate, 0) DESC, video_id))::INT AS rank,
    video_id,
    coalesce(views, 0) AS views,
    coalesce(likes, 0) AS likes,
    coalesce(engagement_rate, 0) AS engagement_rate
FROM generate_series(TIMESTAMP '2024-03-15 00:15:00', TIMESTAMP '2024-03-15 12:00:00', INTERVAL 15 MINUTE) AS checks (check_ts)
JOIN store_versions ON check_ts >= valid_from AND check_ts < valid_to
QUALIFY rank <= 10

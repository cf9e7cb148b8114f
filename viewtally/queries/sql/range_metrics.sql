-- The hourly rows in the table in_range, combined per answer.
SELECT
    answer,
    count(*) AS hours,
    sum(unique_views)::BIGINT AS views,
    sum(likes)::BIGINT AS likes,
    sum(total_watch_time) AS watch_time,
    sum(unique_users)::BIGINT AS unique_users,
    max(countries_reached) AS countries_reached,
    avg(engagement_rate) AS engagement_rate,
    avg(avg_watch_time) AS avg_watch_time
FROM in_range
GROUP BY ALL

-- uses: hourly_metrics
WITH daily AS (
    SELECT video_id, event_date, count(*) FILTER (event_type = 'view') AS plays,
           count(DISTINCT user_id) FILTER (event_type = 'view') AS daily_viewers,
           count(DISTINCT country_code) AS daily_countries, count(*) FILTER (event_type = 'like') AS likes
    FROM flat_events
    GROUP BY ALL
),
combined AS (
    SELECT video_id, hour_start::DATE AS event_date, sum(unique_views)::BIGINT AS summed_viewers,
           max(countries_reached) AS max_countries, avg(engagement_rate) AS mean_engagement
    FROM hourly_metrics
    GROUP BY ALL
)
SELECT video_id, event_date, plays, daily_viewers, summed_viewers, daily_countries, max_countries,
       if(daily_viewers = 0, 0, likes / daily_viewers) AS daily_engagement, mean_engagement
FROM daily JOIN combined USING (video_id, event_date)

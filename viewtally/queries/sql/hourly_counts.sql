-- uses: hourly_metrics
SELECT * EXCLUDE (engagement_rate, avg_watch_time) FROM hourly_metrics

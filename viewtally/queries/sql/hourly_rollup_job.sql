-- uses: hourly_metrics
SELECT * FROM hourly_metrics

-- uses: trailing_hour_metrics
SELECT * FROM trailing_hour_metrics

-- uses: live_metrics
SELECT * FROM live_metrics

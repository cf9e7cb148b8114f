-- uses: trailing_hour_job
SELECT * FROM trailing_hour_job WHERE run_ts = '2024-03-15 00:00:00'

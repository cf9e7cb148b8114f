-- uses: february_hours as in_range, range_metrics
SELECT answer AS video_id, TIMESTAMP '2024-02-01 00:00:00' AS start_time,
       TIMESTAMP '2024-02-29 23:00:00' AS end_time, * EXCLUDE (answer, hours)
FROM range_metrics

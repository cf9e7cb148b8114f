-- uses: march_hours as in_range, range_metrics
SELECT * RENAME (answer AS video_id) FROM range_metrics

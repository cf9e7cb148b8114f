SELECT * REPLACE (hour_start::TIMESTAMP AS hour_start, written_at::TIMESTAMP AS written_at),
       count(*) OVER (PARTITION BY video_id, hour_start) AS stored_rows
FROM hourly_history
QUALIFY row_number() OVER (PARTITION BY video_id, hour_start ORDER BY written_at DESC) = 1

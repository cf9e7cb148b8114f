SELECT request_id AS answer, h.*
FROM request_log r JOIN hourly_history h ON h.video_id = r.video_id AND hour_start BETWEEN start_time AND end_time

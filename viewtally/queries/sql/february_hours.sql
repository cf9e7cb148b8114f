SELECT video_id AS answer, * FROM hourly_history
WHERE hour_start::TIMESTAMP BETWEEN '2024-02-01 00:00:00' AND '2024-02-29 23:00:00'

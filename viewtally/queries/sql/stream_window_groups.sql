-- uses: valid_arrivals as arrivals, in_windows
SELECT video_id, period - INTERVAL 300 SECOND AS window_start, period AS window_end, count(*) AS events,
       list(message_id ORDER BY event_timestamp, message_id) AS message_ids
FROM in_windows
GROUP BY ALL

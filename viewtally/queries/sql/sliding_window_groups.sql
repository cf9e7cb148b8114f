-- uses: valid_arrivals as arrivals, in_windows
SELECT video_id, period - INTERVAL 300 SECOND AS window_start, period AS window_end, event_timestamp, message_id
FROM in_windows

-- uses: checked_messages
SELECT DISTINCT video_id, event_timestamp, text AS payload
FROM checked_messages
WHERE error IS NULL AND event_timestamp > '2024-03-15 11:55:00'

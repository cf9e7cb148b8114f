-- uses: flat_events
SELECT video_id, event_timestamp, event_type, user_id, received_at,
       len([step FOR step IN [1, 2, 3, 4, 5]
            IF received_at >= date_trunc('minute', event_timestamp) + to_minutes(step + 1)])::INT AS missed_windows
FROM flat_events
WHERE missed_windows > 0

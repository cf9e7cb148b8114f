-- uses: valid_events
SELECT message_id, event_timestamp::DATE AS event_date, * EXCLUDE (message_id) FROM valid_events

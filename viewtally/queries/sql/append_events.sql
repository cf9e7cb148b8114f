-- uses: flat_events, valid_events
SELECT event_timestamp::DATE AS event_date, load_id, count(*) AS events,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM (
    SELECT 'initial' AS load_id, event_timestamp FROM flat_events
    UNION ALL
    SELECT 'messages', event_timestamp FROM valid_events
)
GROUP BY ALL

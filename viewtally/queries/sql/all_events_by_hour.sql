-- uses: flat_events, valid_events
SELECT *, date_trunc('hour', event_timestamp) AS period
FROM (SELECT * FROM flat_events UNION ALL BY NAME SELECT * FROM valid_events)

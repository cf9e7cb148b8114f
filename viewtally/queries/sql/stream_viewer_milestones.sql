-- uses: flat_events
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY min(received_at)) AS milestone,
       min(received_at) AS reached_at
FROM flat_events
WHERE event_type = 'view' AND user_id IS NOT NULL
GROUP BY video_id, user_id
QUALIFY regexp_full_match(milestone::VARCHAR, '10+')

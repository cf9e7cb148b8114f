SELECT video_id, mark_seconds, count(*) AS plays, count(*) FILTER (watch_time >= mark_seconds) AS reached,
       reached / plays AS share
FROM raw_events, unnest([5, 15, 30, 60, 120, 300, 600, 1800]) AS marks (mark_seconds)
WHERE event_type = 'view' AND watch_time IS NOT NULL
GROUP BY 1, 2

SELECT video_id, coalesce(COLUMNS(* EXCLUDE (video_id, expires_at)), 0)
FROM metrics_snapshot
WHERE expires_at IS NULL OR expires_at::TIMESTAMP > '2024-03-15 00:00:00'

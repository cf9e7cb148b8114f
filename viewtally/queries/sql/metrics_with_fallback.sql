-- uses: current_metrics, last_five_minutes as measured, standard_metrics
SELECT video_id, 'store' AS source, c.* EXCLUDE (video_id), expires_at::TIMESTAMP AS expires_at
FROM current_metrics c JOIN metrics_snapshot USING (video_id)
UNION ALL
SELECT video_id, 'events', * EXCLUDE (video_id, period), TIMESTAMP '2024-03-15 01:00:00'
FROM standard_metrics ANTI JOIN current_metrics USING (video_id)

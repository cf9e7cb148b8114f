-- uses: requested_hours as in_range, range_metrics
SELECT request_id, video_id, start_time::TIMESTAMP AS start_time, end_time::TIMESTAMP AS end_time,
       answer IS NOT NULL AS found, range_metrics.* EXCLUDE (answer, hours)
FROM request_log LEFT JOIN range_metrics ON answer = request_id
WHERE endpoint = 'historical'

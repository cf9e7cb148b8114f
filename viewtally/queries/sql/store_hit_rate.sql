-- uses: serve_current_requests
SELECT
    date_trunc('hour', request_ts::TIMESTAMP) AS hour_start,
    count(*) AS requests,
    count(*) FILTER (found) AS hits,
    count(*) FILTER (NOT found AND first_write <= request_ts::TIMESTAMP) AS expired,
    requests - hits - expired AS never_stored,
    hits / requests AS hit_rate
FROM request_log
LEFT JOIN (SELECT video_id, min(op_ts) AS first_write FROM writes GROUP BY ALL) USING (video_id)
JOIN serve_current_requests USING (request_id)
GROUP BY 1

-- uses: checked_requests
SELECT endpoint, check_ts, count(*) AS requests, count(*) FILTER (is_error) AS errors,
       100 * errors / requests AS error_rate_percent
FROM checked_requests
GROUP BY 1, 2
HAVING 100 * errors > requests

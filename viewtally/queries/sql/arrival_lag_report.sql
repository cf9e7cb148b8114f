-- uses: flat_events
SELECT
    received_at::DATE AS received_date,
    device_type,
    count(*) AS events,
    count(*) FILTER (lag < 0) AS early,
    count(*) FILTER (lag > 60) AS over_minute,
    count(*) FILTER (received_at >= hour_start + INTERVAL 1 HOUR) AS after_hour,
    list(lag ORDER BY lag)[ceil(count(*) * 50 / 100)::BIGINT] AS p50_lag,
    list(lag ORDER BY lag)[ceil(count(*) * 99 / 100)::BIGINT] AS p99_lag
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6 AS lag FROM flat_events)
GROUP BY 1, 2

-- uses: checked_messages
SELECT hour_start, error, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share, min(message_id) AS first_message_id
FROM (SELECT DISTINCT message_id, date_trunc('hour', publish_time::TIMESTAMP) AS hour_start, error FROM checked_messages)
GROUP BY hour_start, error
QUALIFY error IS NOT NULL

-- uses: checked_messages
SELECT message_id, coalesce(own_time, publish_time::TIMESTAMP) AS event_time,
       if(own_time IS NULL, 'arrival', 'payload') AS time_source
FROM (
    SELECT *, CASE WHEN seconds::DOUBLE BETWEEN 0 AND 253402300799
                   THEN make_timestamp(seconds::DOUBLE::BIGINT * 1000000) END AS own_time
    FROM checked_messages
    WHERE json_type(doc) = 'OBJECT'
)

SELECT DISTINCT message_id, publish_time::TIMESTAMP AS publish_time, octet_length(payload) AS payload_bytes
FROM event_messages

SELECT message_id, publish_time::TIMESTAMP AS publish_time, md5(payload) AS payload_md5 FROM event_messages

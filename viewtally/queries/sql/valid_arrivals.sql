-- uses: checked_messages
SELECT *, publish_time::TIMESTAMP AS received_at FROM checked_messages WHERE error IS NULL

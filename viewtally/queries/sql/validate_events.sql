-- uses: checked_messages
SELECT message_id, error IS NULL AS is_valid, error FROM checked_messages

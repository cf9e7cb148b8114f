-- uses: checked_messages
SELECT message_id, if(error IS NULL, 'events', 'quarantine') AS stored_in, error FROM checked_messages

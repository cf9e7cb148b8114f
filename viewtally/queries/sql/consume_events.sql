-- uses: checked_messages
SELECT message_id, if(doc IS NULL, 'dead_letter', 'handled') AS outcome, count(*) AS deliveries
FROM checked_messages
GROUP BY ALL

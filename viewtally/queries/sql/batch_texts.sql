-- The body that counts for every batch id.
SELECT batch_id, body AS text
FROM event_batches
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY stored_at DESC, body DESC NULLS LAST) = 1

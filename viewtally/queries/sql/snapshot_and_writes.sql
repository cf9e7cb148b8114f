-- uses: logged_writes
SELECT * FROM logged_writes
UNION ALL BY NAME
SELECT * REPLACE (expires_at::TIMESTAMP AS expires_at), TIMESTAMP '-infinity' AS op_ts, 0 AS seq, 'set' AS op
FROM metrics_snapshot

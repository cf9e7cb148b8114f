-- uses: logged_writes as writes, lives
SELECT video_id, life::INT AS life, min(op_ts) AS born_at, max(op_ts) AS last_change_at, count(*) AS changes,
       arg_max(expires_at, (op_ts, seq)) AS expires_at
FROM lives
GROUP BY ALL

-- The table writes with the life of the row to which each belongs. A new life begins with the
-- first write at or after the expiry that the latest set gave.
WITH due AS (
    SELECT *, count(*) FILTER (op = 'set') OVER earlier AS sets_before,
           op_ts >= last_value(expires_at IGNORE NULLS) OVER earlier AS overdue
    FROM writes
    WINDOW earlier AS (PARTITION BY video_id ORDER BY op_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
births AS (
    SELECT *, overdue AND row_number() OVER (PARTITION BY video_id, sets_before, overdue ORDER BY op_ts, seq) = 1 AS reborn
    FROM due
)
SELECT *, 1 + count(*) FILTER (reborn) OVER (PARTITION BY video_id ORDER BY op_ts, seq) AS life FROM births

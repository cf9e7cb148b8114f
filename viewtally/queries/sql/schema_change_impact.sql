-- uses: checked_messages
SELECT
    coalesce(m.error, 'valid') AS old_verdict,
    if(v.text IS NULL, 'malformed_json', coalesce(v.error, 'valid')) AS new_verdict,
    count(*) AS messages
FROM checked_messages m LEFT JOIN verdicts v ON v.text = m.text AND v.proposed
GROUP BY ALL

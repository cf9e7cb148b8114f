-- uses: repair_candidates as documents, verdicts
SELECT DISTINCT
    message_id,
    if(b.text IS NULL, 'malformed_json', b.error) AS error_before,
    if(a.text IS NULL, 'malformed_json', a.error) AS error_after,
    if(a.error IS NULL, a.video_id, NULL) AS video_id,
    a.event_timestamp,
    if(a.error IS NULL, a.event_type, NULL) AS event_type
FROM texts
LEFT JOIN verdicts b ON b.text = texts.text AND NOT b.proposed AND NOT b.repaired
LEFT JOIN verdicts a ON a.text = texts.text AND NOT a.proposed AND a.repaired
WHERE error_before IS NOT NULL

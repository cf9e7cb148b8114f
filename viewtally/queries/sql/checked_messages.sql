-- uses: message_texts as texts, well_formed as documents, verdicts
SELECT
    texts.*,
    verdicts.* EXCLUDE (text, error, proposed),
    if(verdicts.text IS NULL, 'malformed_json', verdicts.error) AS error
FROM texts LEFT JOIN verdicts ON verdicts.text = texts.text AND NOT proposed

-- uses: batch_elements as documents, verdicts
SELECT
    texts.batch_id,
    coalesce(json_type(well_formed.doc) = 'ARRAY', false) AS readable,
    count(place) - count(error) AS valid_events,
    count(error) AS rejected_events,
    arg_min(error, place) FILTER (error IS NOT NULL) AS first_error
FROM texts
LEFT JOIN well_formed USING (text)
LEFT JOIN verdicts ON verdicts.batch_id = texts.batch_id AND NOT proposed
GROUP BY ALL

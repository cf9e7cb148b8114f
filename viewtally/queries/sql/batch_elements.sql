-- uses: batch_texts as texts, well_formed
SELECT batch_id, unnest(elements) AS doc, generate_subscripts(elements, 1) AS place
FROM (
    SELECT batch_id, [coalesce(e, 'null'::JSON) FOR e IN json_extract(doc, '$[*]')] AS elements
    FROM texts JOIN well_formed USING (text)
    WHERE json_type(doc) = 'ARRAY'
)

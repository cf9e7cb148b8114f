-- The distinct values of texts.text that are strict JSON. DuckDB's parser also accepts NaN,
-- trailing commas, huge numbers and repeated keys, so those are ruled out here.
WITH parsed AS MATERIALIZED (
    SELECT DISTINCT text, regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g') AS bare
    FROM texts
    WHERE json_valid(text)
),
repeating AS (
    SELECT text FROM parsed, json_tree(text) AS node GROUP BY text, node.parent, node.key HAVING count(*) > 1
)
SELECT text, text::JSON AS doc
FROM parsed ANTI JOIN repeating USING (text)
WHERE NOT regexp_matches(bare, '(?i)nan|inf|,\s*[\]}]')
  AND [n FOR n IN regexp_extract_all(bare, '\d[\d.eE+-]*') IF NOT coalesce(isfinite(try_cast(n AS DOUBLE)), false)] = []

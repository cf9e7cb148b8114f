"""Brute-force reference implementations of the predefined queries in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

from viewtally.llm.licenses import PHRASES, TEMPLATES

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LICENSE_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
places AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM places
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

TEXT_COUNTS = f"""
WITH
texts AS (
    SELECT
        doc_id,
        regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM places
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeats)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

LICENSE_LABELS = rf"""
WITH
phrases(phrase, label) AS (VALUES {", ".join(map(repr, PHRASES.items()))}),
templates(label, text) AS (VALUES {", ".join(map(repr, TEMPLATES))}),
wanted AS (
    SELECT label, text, len(pairs) AS size, unnest(pairs) AS pair
    FROM (
        SELECT
            *,
            regexp_extract_all(lower(text), {_LICENSE_WORD_PATTERN}) AS words,
            list_distinct([words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))]) AS pairs
        FROM templates
    )
),
texts AS (SELECT doc_id, regexp_split_to_array({_LOWER_TEXT}, '\n[\x20\x09-\x0D]*\n') AS parts FROM documents),
blocks AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS block, regexp_extract_all(unnest(parts), {_LICENSE_WORD_PATTERN}) AS words
    FROM texts
),
places AS MATERIALIZED (
    SELECT
        doc_id,
        block,
        row_number() OVER onward - 1 AS place,
        array_to_string(list(word) OVER (onward ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING), ' ') || ' ' AS ahead,
        CASE WHEN lead(block) OVER onward = block THEN word || ' ' || lead(word) OVER onward END AS pair
    FROM (SELECT doc_id, block, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM blocks)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY block, n)
),
findings AS (
    SELECT doc_id, label, place, NULL AS containment FROM places JOIN phrases ON starts_with(ahead, phrase || ' ')
    UNION ALL
    SELECT doc_id, label, NULL, count(DISTINCT pair) / size
    FROM places JOIN wanted USING (pair)
    GROUP BY doc_id, block, label, text, size
    HAVING 100 * count(DISTINCT pair) >= 85 * size
)
SELECT
    doc_id,
    coalesce(min(n), 0) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (place IS NOT NULL), '') AS base_labels,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
    coalesce(max(containment), 0)::DOUBLE AS score
FROM documents
LEFT JOIN (SELECT doc_id, count(*) AS n FROM places GROUP BY doc_id) USING (doc_id)
LEFT JOIN findings USING (doc_id)
GROUP BY doc_id
"""

-- The columns of document_licenses that cover the four base phrases.
WITH text AS (
    SELECT row_number() OVER () AS row, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
word AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position FROM text),
place AS (
    SELECT row, position,
        string_agg(word || ' ', '') OVER (PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
            AS ahead
    FROM word
),
found AS (
    SELECT row, position, label FROM place
    JOIN (
        VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
            ('mit license ', 'mit')
    ) phrases(phrase, label) ON starts_with(ahead, phrase)
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM text LEFT JOIN (
    SELECT row, count(*) AS n_base, min(position) AS first_word, max(position) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM found GROUP BY row
) USING (row)

-- The columns of language_model_scores that come from the add-one word model. A space stands for the end of a text.
WITH text AS (
    SELECT row_number() OVER () AS row, doc_id, held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN folds USING (doc_id)
),
token AS (SELECT * EXCLUDE (text), unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token FROM text),
model AS (SELECT token, count(*) AS seen FROM token WHERE NOT held_out GROUP BY token),
corpus AS (SELECT coalesce(sum(seen), 0)::BIGINT AS tokens, count(*) AS different FROM model)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, tokens AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (tokens + different + 1))) AS base_score
FROM token LEFT JOIN model USING (token), corpus
GROUP BY row, doc_id, held_out, tokens

SELECT state AS nppes_provider_state, generic_name,
    (row_number() OVER (PARTITION BY state ORDER BY generic_name) - 1)::INT AS position,
    count(*) OVER (PARTITION BY state) AS vocabulary_size
FROM mix_share WHERE state IS NOT NULL GROUP BY state, generic_name

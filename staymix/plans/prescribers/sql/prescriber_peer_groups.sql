WITH RECURSIVE link AS MATERIALIZED (
    SELECT state, npi_a, npi_b FROM state_pair WHERE npi_a <> npi_b AND fewest_generics >= 5 AND distance <= 0.1
),
reached(state, npi, npi_a) AS (
    SELECT state, npi, npi FROM mix WHERE state IS NOT NULL
    UNION
    SELECT state, npi, npi_b FROM reached NATURAL JOIN link
)
SELECT state AS nppes_provider_state, npi, min(npi_a) AS group_npi, count(*) AS group_size, coalesce(degree, 0) AS links
FROM reached NATURAL LEFT JOIN (SELECT state, npi_a AS npi, count(*) AS degree FROM link GROUP BY ALL) GROUP BY ALL

WITH named AS (
    SELECT nppes_provider_state, npi, basis, if(basis = 'drug', drug_name, generic_name) AS name,
        coalesce(sum(total_claim_count), 0)::BIGINT AS claims
    FROM prescriptions, (VALUES ('drug'), ('generic')) bases(basis)
    WHERE nppes_provider_state IS NOT NULL AND npi IS NOT NULL AND name IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT *, dense_rank() OVER (own ORDER BY name) - 1 AS position, count(DISTINCT name) OVER own AS name_columns
    FROM named WINDOW own AS (PARTITION BY nppes_provider_state, basis)
),
sparse AS (
    SELECT nppes_provider_state, npi, basis, name_columns,
        coalesce(list({'position': position, 'name': name, 'claims': claims} ORDER BY name) FILTER (claims <> 0), [])
            AS cells
    FROM placed GROUP BY ALL
),
totals AS (
    SELECT nppes_provider_state, npi, specialty_desc, coalesce(sum(total_claim_count), 0)::BIGINT AS total_claim_count,
        count(*) AS drug_count
    FROM prescriptions WHERE specialty_desc IS NOT NULL GROUP BY ALL
)
SELECT nppes_provider_state, basis,
    row_number() OVER (
        PARTITION BY nppes_provider_state, basis ORDER BY if(basis = 'drug', npi, 0), specialty_desc, npi
    ) - 1 AS row_position,
    npi, specialty_desc, total_claim_count, drug_count, name_columns, cells
FROM totals NATURAL JOIN sparse

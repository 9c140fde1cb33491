WITH drug AS (
    SELECT nppes_provider_state, npi, drug_name, coalesce(sum(total_claim_count), 0)::BIGINT AS claims
    FROM prescriptions GROUP BY ALL
)
SELECT * FROM (
    SELECT nppes_provider_state, npi, specialty_desc, coalesce(sum(total_claim_count), 0)::BIGINT AS total_claim_count,
        count(*) AS drug_count
    FROM prescriptions WHERE specialty_desc IS NOT NULL GROUP BY ALL
) NATURAL JOIN (
    SELECT nppes_provider_state, npi, coalesce(
        list({'drug_name': drug_name, 'claims': claims} ORDER BY drug_name) FILTER (drug_name IS NOT NULL), []
    ) AS drugs
    FROM drug GROUP BY ALL
)

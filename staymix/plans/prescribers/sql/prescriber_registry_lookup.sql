SELECT npi, coalesce(sum(total_claim_count), 0)::BIGINT AS total_claims, record_id,
    provider_name.first_name, provider_name.last_name, provider_name.credential, practice_address.city,
    practice_address.state AS registry_state, specialties[1] AS main_specialty,
    bool_or(nppes_provider_state IS NOT DISTINCT FROM practice_address.state)
        FILTER (practice_address.state IS NOT NULL) AS state_agrees
FROM prescriptions LEFT JOIN (
    SELECT * FROM provider_registry
    QUALIFY row_number() OVER (PARTITION BY npi ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
) USING (npi)
WHERE npi IS NOT NULL GROUP BY ALL

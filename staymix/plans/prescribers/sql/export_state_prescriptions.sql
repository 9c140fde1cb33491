SELECT nppes_provider_state, row_number() OVER (
    PARTITION BY nppes_provider_state ORDER BY specialty_desc, npi, drug_name, generic_name, total_claim_count
) - 1 AS row_position, * EXCLUDE (nppes_provider_state)
FROM prescriptions WHERE nppes_provider_state IS NOT NULL

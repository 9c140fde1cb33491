SELECT *, coalesce(npi NOT BETWEEN 1000000000 AND 9999999999, true) AS bad_npi,
    coalesce(total_claim_count <= 11, true) AS bad_count,
    coalesce('' IN (nppes_provider_state, specialty_desc, drug_name, generic_name), true) AS missing_text,
    npi IS NOT NULL AND count(drug_name) OVER (PARTITION BY npi, drug_name) > 1 AS repeated_key
FROM prescriptions QUALIFY bad_npi OR bad_count OR missing_text OR repeated_key

SELECT nppes_provider_state, drug_name, coalesce(sum(total_claim_count), 0)::BIGINT AS claims,
    count(DISTINCT npi) AS prescribers, sum(claims) OVER (PARTITION BY drug_name)::BIGINT AS national_claims
FROM prescriptions WHERE drug_name IS NOT NULL GROUP BY nppes_provider_state, drug_name

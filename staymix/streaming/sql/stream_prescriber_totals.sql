SELECT npi, sum(claims)::BIGINT AS total_claim_count, sum(claim_rows)::BIGINT AS drug_count,
    first(generic_name ORDER BY claims DESC, generic_name) FILTER (generic_name IS NOT NULL) AS top_generic,
    npi IN (SELECT npi FROM provider_registry) AS is_registered
FROM (
    SELECT npi, generic_name, coalesce(sum(total_claim_count), 0) AS claims, count(*) AS claim_rows
    FROM prescriptions WHERE npi IS NOT NULL GROUP BY ALL
)
GROUP BY npi

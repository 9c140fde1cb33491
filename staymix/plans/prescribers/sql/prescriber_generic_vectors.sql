SELECT state AS nppes_provider_state, npi, sum(claims)::BIGINT AS total_claims, count(claims) AS generics,
    list(coalesce(claims, 0)::BIGINT ORDER BY generic_name) AS claim_counts
FROM (SELECT state, npi FROM mix) NATURAL JOIN (SELECT DISTINCT state, generic_name FROM mix_share)
NATURAL LEFT JOIN mix_share GROUP BY ALL

SELECT npi, generic_name, claims::BIGINT AS claims, sum(claims) OVER (PARTITION BY npi)::BIGINT AS prescriber_claims,
    share
FROM mix_share WHERE state IS NULL

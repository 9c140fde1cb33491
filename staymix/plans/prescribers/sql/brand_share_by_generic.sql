WITH product AS (
    SELECT nppes_provider_state, generic_name, drug_name, sum(total_claim_count) AS amount,
        translate(trim(drug_name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            <> translate(trim(generic_name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS branded
    FROM prescriptions
    WHERE COLUMNS('state|name') IS NOT NULL AND total_claim_count > 0 GROUP BY ALL
)
SELECT nppes_provider_state, generic_name, count(*) AS products, sum(amount)::BIGINT AS claims,
    sum(if(branded, amount, 0))::BIGINT AS brand_claims, sum(if(branded, amount, 0)) / sum(amount) AS brand_share,
    first(drug_name ORDER BY amount DESC, drug_name) FILTER (branded) AS top_brand
FROM product GROUP BY ALL

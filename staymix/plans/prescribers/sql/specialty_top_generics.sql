SELECT specialty_desc,
    row_number() OVER (PARTITION BY specialty_desc ORDER BY sum(total_claim_count) DESC, generic_name)::INT
        AS generic_rank,
    generic_name, sum(total_claim_count)::BIGINT AS claims, count(DISTINCT npi) AS prescribers,
    claims / sum(claims) OVER (PARTITION BY specialty_desc) AS share,
    share / (sum(claims) OVER (PARTITION BY generic_name) / sum(claims) OVER ()) AS lift
FROM claim WHERE specialty_desc IS NOT NULL GROUP BY specialty_desc, generic_name QUALIFY generic_rank <= 16

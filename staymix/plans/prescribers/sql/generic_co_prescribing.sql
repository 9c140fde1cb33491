WITH holding AS (
    SELECT npi, generic_name, count(*) OVER (PARTITION BY generic_name) AS size FROM claim GROUP BY npi, generic_name
)
SELECT generic_name,
    row_number() OVER (PARTITION BY generic_name ORDER BY jaccard DESC, partner_name)::INT AS partner_rank,
    * EXCLUDE (generic_name)
FROM (
    SELECT a.generic_name, b.generic_name AS partner_name, count(*) AS shared_prescribers,
        count(*) / (max(a.size + b.size) - count(*)) AS jaccard
    FROM holding a JOIN holding b ON a.npi = b.npi AND a.generic_name <> b.generic_name GROUP BY ALL
)
QUALIFY partner_rank <= 10

WITH ranked AS (
    SELECT ccs_procedure_code, facility_id,
        rank() OVER (PARTITION BY ccs_procedure_code ORDER BY days)
            + (count(*) OVER (PARTITION BY ccs_procedure_code, days) - 1) / 2 AS r
    FROM stay WHERE days IS NOT NULL AND facility_id IS NOT NULL AND ccs_procedure_code IS NOT NULL
),
centred AS (
    SELECT *, avg(r) OVER (PARTITION BY ccs_procedure_code) AS overall,
        avg(r) OVER (PARTITION BY ccs_procedure_code, facility_id) AS own
    FROM ranked
)
SELECT * REPLACE (CASE WHEN facilities > 1 THEN if(h_statistic < 1e-9, 0, h_statistic) END AS h_statistic)
FROM (
    SELECT ccs_procedure_code, count(*) AS stays, count(DISTINCT facility_id) AS facilities,
        (count(*) - 1) * sum(pow(own - overall, 2)) / nullif(sum(pow(r - overall, 2)), 0) AS h_statistic
    FROM centred GROUP BY ALL
)

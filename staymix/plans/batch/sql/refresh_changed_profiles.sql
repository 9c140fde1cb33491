WITH touched AS (
    SELECT discharge_year, facility_id, true AS is_touched FROM discharges SEMI JOIN discharge_updates USING (row_id)
    UNION
    SELECT discharge_year, facility_id, true FROM merged_stay WHERE origin <> 'unchanged'
)
SELECT discharge_year, facility_id, apr_drg_code, count(*) AS stays, sum(died)::BIGINT AS deaths,
    quantile_cont(days, 0.5) AS median_days, is_touched IS NOT NULL AS recomputed
FROM merged_stay NATURAL LEFT JOIN touched WHERE facility_id IS NOT NULL AND apr_drg_code IS NOT NULL GROUP BY ALL

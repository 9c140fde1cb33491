WITH used AS (
    SELECT * FROM stay WHERE ccs_procedure_code IS NOT NULL AND facility_id IS NOT NULL
),
cohort AS (
    SELECT ccs_procedure_code, discharge_year, count(*) AS size, count(DISTINCT facility_id) AS cohort_facilities,
        quantile_cont(days, 0.5) AS cohort_median_days
    FROM used GROUP BY ALL
)
SELECT ccs_procedure_code, discharge_year, facility_id, count(*) AS stays, sum(died)::BIGINT AS deaths,
    avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days, count(*) / max(size) AS cohort_share,
    cohort_facilities, cohort_median_days
FROM used JOIN cohort USING (ccs_procedure_code, discharge_year) GROUP BY ALL

SELECT discharge_year,
    (3 - bit_count(grouping(apr_mdc_code, apr_drg_code, apr_severity_of_illness_code)))::INT AS depth,
    apr_mdc_code, apr_drg_code, apr_severity_of_illness_code, count(*) AS stays, sum(died)::BIGINT AS deaths,
    avg(died) AS death_rate, count(DISTINCT facility_id) AS facilities, quantile_cont(days, 0.5) AS median_days
FROM stay GROUP BY discharge_year, ROLLUP (apr_mdc_code, apr_drg_code, apr_severity_of_illness_code)

WITH fence AS (
    SELECT apr_drg_code, apr_severity_of_illness_code,
        2.5 * quantile_cont(days, 0.75) - 1.5 * quantile_cont(days, 0.25) AS upper_fence
    FROM stay GROUP BY ALL
)
SELECT row_id, discharge_year, facility_id, apr_drg_code, apr_severity_of_illness_code, days, upper_fence,
    days - upper_fence AS excess_days
FROM stay JOIN fence USING (apr_drg_code, apr_severity_of_illness_code) WHERE days > upper_fence

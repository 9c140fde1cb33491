WITH accepted AS (
    SELECT * REPLACE (arg_min(facility_id_with_description, row_id) OVER unit AS facility_id_with_description),
        length_of_stay_number AS days
    FROM prepared_stay WINDOW unit AS (PARTITION BY discharge_year, facility_id)
    QUALIFY bool_and(days IS NOT NULL AND facility_id IS NOT NULL AND apr_drg_code IS NOT NULL
        AND apr_mdc_code IS NOT NULL AND apr_severity_of_illness_code IS NOT NULL) OVER unit
),
category AS (
    SELECT *, count(*) AS stays FROM (
        SELECT discharge_year, facility_id, apr_drg_code_with_description, unnest([
            'year: ' || age_group, 'APR severity: ' || apr_severity_of_illness_code_with_description,
            'mortality risk: ' || apr_risk_of_mortality, 'gender: ' || gender, 'ins: ' || source_of_payment_1
        ]) AS name
        FROM accepted
    ) WHERE name IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
    SELECT discharge_year, facility_id, facility_id_with_description, apr_drg_code_with_description,
        count(*) AS number_of_discharges, count(*) FILTER (in_hospital_mortality) AS in_hospital_mortality_sum,
        avg(in_hospital_mortality::INT) AS in_hospital_mortality_rate,
        avg(days) AS length_of_stay_number_mean, sum(days)::BIGINT AS length_of_stay_number_sum,
        quantile_cont(days, 0.01) AS length_of_stay_number_percentile_01th,
        quantile_cont(days, 0.05) AS length_of_stay_number_percentile_05th,
        quantile_cont(days, 0.25) AS length_of_stay_number_percentile_25th,
        quantile_cont(days, 0.50) AS length_of_stay_number_percentile_50th,
        quantile_cont(days, 0.75) AS length_of_stay_number_percentile_75th,
        quantile_cont(days, 0.95) AS length_of_stay_number_percentile_95th,
        quantile_cont(days, 0.99) AS length_of_stay_number_percentile_99th
    FROM accepted GROUP BY ALL
) NATURAL JOIN (
    SELECT * EXCLUDE (name, stays), list({'name': name, 'stays': stays} ORDER BY name) AS breakdown
    FROM category GROUP BY ALL
)

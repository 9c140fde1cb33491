SELECT *, row_number() OVER (
    PARTITION BY facility_name ORDER BY number_hospital_deaths_per_discharge DESC, apr_drg_with_code
) AS rate_rank
FROM (
    SELECT facility_name,
        right('00' || apr_drg_code, 3) || ' - ' || coalesce(apr_drg_description, 'nan') AS apr_drg_with_code,
        count(*) AS discharges, sum(days)::BIGINT AS total_days, avg(days) AS mean_length_of_stay,
        sum(died)::BIGINT AS number_of_in_hospital_deaths,
        sum(died) / count(*) AS number_hospital_deaths_per_discharge,
        sum(died) / nullif(sum(days), 0) AS number_hospital_deaths_per_patient_days
    FROM stay WHERE facility_name IS NOT NULL AND apr_drg_code IS NOT NULL AND days IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 10 AND sum(died) > 0
)

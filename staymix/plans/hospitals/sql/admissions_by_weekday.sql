WITH week AS (
    SELECT unnest(['SUN', 'MON', 'TUE', 'WED', 'THU', 'FRI', 'SAT']) AS name, unnest(range(1, 8))::INT AS day_position
)
SELECT *, admissions / nullif(sum(admissions) OVER (PARTITION BY ccs_procedure_code), 0) AS share
FROM (
    SELECT ccs_procedure_code, day_position, name AS admit_day_of_week,
        count(*) FILTER (discharges.admit_day_of_week = name) AS admissions
    FROM discharges, week WHERE ccs_procedure_code IS NOT NULL GROUP BY ALL
)

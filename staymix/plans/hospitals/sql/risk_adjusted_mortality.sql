WITH risk AS (
    SELECT *, avg(died) OVER (PARTITION BY discharge_year, apr_drg_code, apr_risk_of_mortality) AS p FROM stay
)
SELECT * REPLACE (if(abs(z_score) < 1e-9, 0, z_score) AS z_score)
FROM (
    SELECT discharge_year, facility_id, count(*) AS stays, sum(died)::BIGINT AS deaths, sum(p) AS expected_deaths,
        sum(died) / nullif(sum(p), 0) AS mortality_ratio,
        (sum(died) - sum(p)) / sqrt(nullif(sum(p * (1 - p)), 0)) AS z_score
    FROM risk WHERE facility_id IS NOT NULL GROUP BY ALL
)

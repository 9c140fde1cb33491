WITH charted AS (
    SELECT discharge_year, days AS x, unnest([
        ['age_gender', age_group, gender],
        ['facility', facility_id::VARCHAR, ''],
        ['facility_up_to_40', facility_id::VARCHAR, if(days <= 40, '', NULL)],
        ['year_up_to_20', '', if(days <= 20, '', NULL)]
    ]) AS part
    FROM stay WHERE ccs_procedure_code = 105 AND days IS NOT NULL
),
curve AS (
    SELECT discharge_year, part, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS low, max(x) AS high
    FROM charted WHERE part[2] IS NOT NULL AND part[3] IS NOT NULL GROUP BY ALL HAVING low < high
),
grid AS (
    SELECT *, low - 2 * h + point * (high - low + 4 * h) / 99 AS days FROM curve, range(100) points(point)
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (
    SELECT discharge_year, part[1] AS chart, part[2] AS group_value, part[3] AS subgroup_value, point::INT AS point,
        days, avg(exp(-0.5 * pow((days - x) / h, 2)) / h / sqrt(2 * pi())) AS density
    FROM grid JOIN charted USING (discharge_year, part) GROUP BY ALL
)

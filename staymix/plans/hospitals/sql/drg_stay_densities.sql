WITH curve AS (
    SELECT apr_drg_code, apr_severity_of_illness_code, stddev_samp(days) * pow(count(days), -0.2) AS h,
        min(days) AS low, max(days) AS high
    FROM stay GROUP BY ALL HAVING low < high
),
grid AS (
    SELECT *, low - 2 * h + point * (high - low + 4 * h) / 99 AS place FROM curve, range(100) points(point)
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (
    SELECT apr_drg_code, apr_severity_of_illness_code, point::INT AS point, count(stay.days) AS stays, place AS days,
        avg(exp(-0.5 * pow((place - stay.days) / h, 2)) / h / sqrt(2 * pi())) AS density
    FROM grid JOIN stay USING (apr_drg_code, apr_severity_of_illness_code) GROUP BY ALL
)

WITH ranged AS (
    SELECT discharge_year, stay_range, known_days AS x,
        quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.75) OVER box AS q3, 1.5 * (q3 - q1) AS reach
    FROM stay, (VALUES ('all'), ('up_to_20')) ranges(stay_range)
    WHERE ccs_procedure_code = 105 AND x IS NOT NULL AND (stay_range = 'all' OR x <= 20)
    WINDOW box AS (PARTITION BY discharge_year, stay_range)
)
SELECT discharge_year, stay_range, count(*) AS stays, q1, quantile_cont(x, 0.5) AS median, q3,
    least(min(x) FILTER (x >= q1 - reach), min(q1)) AS whisker_low,
    greatest(max(x) FILTER (x <= q3 + reach), max(q3)) AS whisker_high,
    count(*) FILTER (x < q1 - reach OR x > q3 + reach) AS outliers
FROM ranged GROUP BY ALL

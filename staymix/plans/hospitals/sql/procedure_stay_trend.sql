WITH fitted AS (
    SELECT ccs_procedure_code, discharge_year, days,
        discharge_year - avg(discharge_year) OVER code AS x, days - avg(days) OVER code AS y,
        CASE WHEN regr_sxx(days, discharge_year) OVER code > 0 THEN regr_slope(days, discharge_year) OVER code END AS b
    FROM stay WHERE days IS NOT NULL AND ccs_procedure_code IS NOT NULL
    WINDOW code AS (PARTITION BY ccs_procedure_code)
)
SELECT * REPLACE (if(abs(slope) < 1e-6, 0, slope) AS slope, if(slope_error < 1e-6, 0, slope_error) AS slope_error)
FROM (
    SELECT ccs_procedure_code, count(*) AS stays, count(DISTINCT discharge_year) AS years, avg(days) AS mean_days,
        max(b) AS slope, sqrt(sum(pow(y - b * x, 2)) / nullif(count(*) - 2, 0) / sum(x * x)) AS slope_error
    FROM fitted GROUP BY ALL
)

WITH prescriber AS (
    SELECT nppes_provider_state, specialty_desc, count(*)::DOUBLE AS x,
        quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.75) OVER box AS q3, 1.5 * (q3 - q1) AS reach
    FROM prescriptions
    WHERE npi IS NOT NULL AND nppes_provider_state IS NOT NULL
        AND specialty_desc IN ('Cardiology', 'Internal Medicine', 'Psychiatry & Neurology')
    GROUP BY nppes_provider_state, specialty_desc, npi
    WINDOW box AS (PARTITION BY nppes_provider_state, specialty_desc)
)
SELECT nppes_provider_state, specialty_desc, count(*) AS prescribers, q1, quantile_cont(x, 0.5) AS median, q3,
    least(min(x) FILTER (x >= q1 - reach), min(q1)) AS whisker_low,
    greatest(max(x) FILTER (x <= q3 + reach), max(q3)) AS whisker_high,
    count(*) FILTER (x < q1 - reach OR x > q3 + reach) AS outliers
FROM prescriber GROUP BY ALL

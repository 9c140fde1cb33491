WITH point AS (
    SELECT chart, discharge_year::VARCHAR AS group_value, '' AS subgroup_value, row_id AS member, known_days AS value
    FROM stay, (VALUES ('stay_all'), ('stay_up_to_20')) charts(chart)
    WHERE ccs_procedure_code = 105 AND value IS NOT NULL AND (chart = 'stay_all' OR value <= 20)
    UNION ALL
    SELECT 'drug_count', nppes_provider_state, specialty_desc, npi::VARCHAR, count(*)
    FROM prescriptions
    WHERE npi IS NOT NULL AND nppes_provider_state IS NOT NULL
        AND specialty_desc IN ('Cardiology', 'Internal Medicine', 'Psychiatry & Neurology')
    GROUP BY ALL
),
boxed AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3
    FROM point WINDOW box AS (PARTITION BY chart, group_value, subgroup_value)
)
SELECT * EXCLUDE (q1, q3), 'low' AS side, q1 - 1.5 * (q3 - q1) AS fence FROM boxed WHERE value < fence
UNION ALL
SELECT * EXCLUDE (q1, q3), 'high', q3 + 1.5 * (q3 - q1) AS fence FROM boxed WHERE value > fence

WITH peer AS (
    SELECT npi_a AS npi, specialty_b FROM state_pair WHERE state = 'DC' AND npi_a <> npi_b AND specialty_b IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY npi_a ORDER BY distance, specialty_b, npi_b) <= 40
)
SELECT specialty AS specialty_desc, count(DISTINCT npi) AS prescribers, count(specialty_b) AS peers,
    count(*) FILTER (specialty_b = specialty) AS same_specialty, avg((specialty_b = specialty)::INT) AS agreement
FROM mix LEFT JOIN peer USING (npi) WHERE state = 'DC' AND specialty IS NOT NULL GROUP BY ALL

WITH probe AS (
    SELECT npi AS probe_npi, square AS probe_square FROM mix
    WHERE state IS NULL AND specialty = 'Psychiatry & Neurology' AND npi IN (SELECT npi FROM mix WHERE state = 'DC')
    QUALIFY row_number() OVER (ORDER BY claims DESC, npi) = 1
),
overlap AS (
    SELECT a.npi, sum(a.share * b.share) AS dot
    FROM mix_share a JOIN mix_share b USING (generic_name) JOIN probe ON b.npi = probe_npi
    WHERE a.state IS NULL AND b.state IS NULL GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY distance, matrix_position) AS distance_rank
FROM (
    SELECT npi, probe_npi, specialty AS specialty_desc,
        row_number() OVER (ORDER BY specialty NULLS LAST, npi) - 1 AS matrix_position,
        round(sqrt(greatest(square + probe_square - 2 * coalesce(dot, 0), 0)), 6) AS distance
    FROM mix LEFT JOIN overlap USING (npi), probe WHERE state IS NULL
)

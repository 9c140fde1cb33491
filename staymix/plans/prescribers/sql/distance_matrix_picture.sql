WITH placed AS (
    SELECT npi,
        ((row_number() OVER (ORDER BY specialty NULLS LAST, npi) - 1) * 48 // greatest(48, count(*) OVER ()))::INT
            AS pixel
    FROM mix WHERE state = 'DC'
)
SELECT least(a.pixel, b.pixel) AS pixel_row, greatest(a.pixel, b.pixel) AS pixel_column, count(*) AS pairs,
    avg(distance) AS mean_distance
FROM state_pair JOIN placed a ON a.npi = npi_a JOIN placed b ON b.npi = npi_b
WHERE state = 'DC' AND npi_a < npi_b GROUP BY ALL

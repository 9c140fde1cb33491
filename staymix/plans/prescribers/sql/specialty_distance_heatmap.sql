SELECT least(p.specialty_a, p.specialty_b) AS specialty_a, greatest(p.specialty_a, p.specialty_b) AS specialty_b,
    count(*) AS pairs, avg(distance) AS mean_distance
FROM state_pair p
WHERE state = 'DC' AND npi_a < npi_b AND p.specialty_a IS NOT NULL AND p.specialty_b IS NOT NULL GROUP BY ALL

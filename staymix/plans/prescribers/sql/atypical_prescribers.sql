WITH member AS (
    SELECT npi, specialty, square, count(*) OVER (PARTITION BY specialty) AS size
    FROM mix WHERE state IS NULL AND specialty IS NOT NULL
),
entry AS (
    SELECT npi, generic_name, share FROM mix_share WHERE state IS NULL
),
usual AS (
    SELECT specialty AS other, generic_name, sum(share) / max(size) AS mean FROM entry NATURAL JOIN member GROUP BY ALL
),
compared AS (
    SELECT npi, specialty, other, round(sqrt(greatest(square + usual_square - 2 * coalesce(dot, 0), 0)), 6) AS distance
    FROM member JOIN (SELECT other, sum(mean * mean) AS usual_square FROM usual GROUP BY ALL) ON true
    NATURAL LEFT JOIN (SELECT npi, other, sum(share * mean) AS dot FROM entry NATURAL JOIN usual GROUP BY ALL)
)
SELECT npi, specialty AS specialty_desc, max(distance) FILTER (other = specialty) AS own_distance,
    first(other ORDER BY distance, other <> specialty, other) AS nearest_specialty, min(distance) AS nearest_distance,
    nearest_specialty <> specialty AS is_atypical
FROM compared GROUP BY npi, specialty

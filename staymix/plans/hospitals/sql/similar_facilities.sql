WITH cell AS (
    SELECT facility_id AS id, apr_drg_code, count(*) AS stays, sum(died) AS deaths,
        stays / sum(stays) OVER (PARTITION BY facility_id) AS share
    FROM stay WHERE facility_id IS NOT NULL AND apr_drg_code IS NOT NULL GROUP BY facility_id, apr_drg_code
),
facility AS (
    SELECT id, sum(deaths) / sum(stays) AS rate, sum(share * share) AS square FROM cell GROUP BY id
),
overlap AS (
    SELECT a.id AS id_a, b.id AS id_b, sum(a.share * b.share) AS dot
    FROM cell a JOIN cell b USING (apr_drg_code) GROUP BY ALL
)
SELECT facility_id, row_number() OVER (PARTITION BY facility_id ORDER BY distance, peer_facility_id)::INT AS peer_rank,
    * EXCLUDE (facility_id)
FROM (
    SELECT a.id AS facility_id, b.id AS peer_facility_id,
        round(sqrt(greatest(a.square + b.square - 2 * coalesce(dot, 0), 0)), 6) AS distance,
        a.rate AS death_rate, b.rate AS peer_death_rate
    FROM facility a JOIN facility b ON a.id <> b.id LEFT JOIN overlap ON id_a = a.id AND id_b = b.id
)
QUALIFY peer_rank <= 5

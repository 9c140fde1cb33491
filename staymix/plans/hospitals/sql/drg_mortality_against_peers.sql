WITH cell AS (
    SELECT apr_drg_code, facility_id, count(*) AS stays, sum(died)::BIGINT AS deaths, deaths / stays AS rate,
        (sum(stays) OVER code - stays)::BIGINT AS peer_stays, (sum(deaths) OVER code - deaths)::BIGINT AS peer_deaths
    FROM stay WHERE facility_id IS NOT NULL AND apr_drg_code IS NOT NULL
    GROUP BY apr_drg_code, facility_id WINDOW code AS (PARTITION BY apr_drg_code)
)
SELECT *, peer_deaths / nullif(peer_stays, 0) AS peer_rate, rate / nullif(peer_rate, 0) AS rate_ratio,
    rank() OVER (PARTITION BY apr_drg_code ORDER BY rate DESC) AS rate_rank
FROM cell WHERE stays >= 10

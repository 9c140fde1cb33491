WITH cell AS (
    SELECT ccs_procedure_code, facility_id, days, count(*) AS n
    FROM stay WHERE days IS NOT NULL AND facility_id IS NOT NULL AND ccs_procedure_code IS NOT NULL GROUP BY ALL
),
cohort AS (
    SELECT ccs_procedure_code, sum(tied) AS size, sum(tied * tied * tied - tied) AS ties
    FROM (SELECT ccs_procedure_code, sum(n) AS tied FROM cell GROUP BY ccs_procedure_code, days) GROUP BY ALL
),
compared AS (
    SELECT ccs_procedure_code, a.facility_id, sum(a.n * b.n * (sign(a.days - b.days) + 1)) / 2 AS longer
    FROM cell a JOIN cell b USING (ccs_procedure_code) WHERE a.facility_id <> b.facility_id GROUP BY ALL
)
SELECT ccs_procedure_code, facility_id, stays, (size - stays)::BIGINT AS other_stays,
    longer / (stays * other_stays) AS longer_share,
    (longer - stays * other_stays / 2)
        / sqrt(nullif(stays * other_stays / 12 * (size + 1 - ties / nullif(size * (size - 1), 0)), 0)) AS z_score
FROM (SELECT ccs_procedure_code, facility_id, sum(n)::BIGINT AS stays FROM cell GROUP BY ALL)
NATURAL JOIN cohort NATURAL LEFT JOIN compared

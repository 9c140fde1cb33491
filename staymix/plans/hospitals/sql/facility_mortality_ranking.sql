SELECT *, rate_rank <= 25 AS in_top_25, discharge_count >= 1000 AS is_large
FROM (
    SELECT facility_name, count(*) AS discharge_count, sum(died)::BIGINT AS expired_count,
        sum(died) / count(*) AS expired_rate_per_discharge,
        row_number() OVER (ORDER BY sum(died) / count(*) DESC, facility_name NULLS LAST) AS rate_rank
    FROM stay GROUP BY facility_name HAVING sum(died) > 0
)

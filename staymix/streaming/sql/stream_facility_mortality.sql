SELECT discharge_year, facility_id, count(*) AS discharge_count, sum(died)::BIGINT AS expired_count,
    avg(died) AS expired_rate_per_discharge
FROM stay GROUP BY ALL

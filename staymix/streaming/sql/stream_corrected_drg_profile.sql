SELECT discharge_year, apr_drg_code, count(*) AS stays, sum(died)::BIGINT AS deaths, avg(died) AS death_rate,
    coalesce(sum(days), 0)::BIGINT AS total_days
FROM merged_stay GROUP BY ALL

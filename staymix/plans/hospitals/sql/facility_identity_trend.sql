SELECT group_id, discharge_year, count(DISTINCT facility_id) AS ids, count(*) AS stays, sum(died)::BIGINT AS deaths,
    avg(days) AS mean_days, avg(died) AS death_rate
FROM stay JOIN facility_identity USING (facility_id) GROUP BY ALL

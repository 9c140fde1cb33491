SELECT ['cell', 'facility', 'year', 'all'][grouping(facility_name, discharge_year) + 1] AS level,
    facility_name, discharge_year, count(*) AS stays, count(length_of_stay) AS stays_reported,
    count(known_days) AS stays_with_days, avg(known_days) AS mean_days, quantile_cont(known_days, 0.5) AS median_days
FROM stay WHERE ccs_procedure_code = 105 AND facility_name IS NOT NULL
GROUP BY CUBE (facility_name, discharge_year) HAVING count(*) > 0

WITH cell AS (
    SELECT facility_name AS name, discharge_year, unnest(['count', 'mean', 'median']) AS measure,
        unnest([count(*), avg(known_days), quantile_cont(known_days, 0.5)]) AS amount,
        unnest([0, NULL, NULL]) AS if_empty
    FROM stay WHERE facility_name IS NOT NULL GROUP BY CUBE (facility_name, discharge_year) HAVING count(*) > 0
)
SELECT measure, name IS NULL AS is_total, coalesce(name, 'All') AS facility_name,
    coalesce(max(amount) FILTER (discharge_year = 2009), if_empty) AS y2009,
    coalesce(max(amount) FILTER (discharge_year = 2010), if_empty) AS y2010,
    coalesce(max(amount) FILTER (discharge_year = 2011), if_empty) AS y2011,
    coalesce(max(amount) FILTER (discharge_year = 2012), if_empty) AS y2012,
    coalesce(max(amount) FILTER (discharge_year = 2013), if_empty) AS y2013,
    coalesce(max(amount) FILTER (discharge_year = 2014), if_empty) AS y2014,
    max(amount) FILTER (discharge_year IS NULL) AS all_years
FROM cell GROUP BY measure, name, if_empty

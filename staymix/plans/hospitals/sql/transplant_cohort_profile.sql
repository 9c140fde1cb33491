SELECT discharge_year, part[1] AS section, part[2] AS group_value, part[3] AS subgroup_value,
    count(*) AS stays, count(days) AS stays_with_days, avg(days) AS mean_days
FROM (
    SELECT discharge_year, days, unnest([
        ['all', 'all', ''],
        ['facility', right('000' || facility_id, 4) || ' - ' || coalesce(facility_name, 'nan'), ''],
        ['age', age_group, ''],
        ['disposition', patient_disposition, ''],
        ['weekday', admit_day_of_week, ''],
        ['disposition_facility', patient_disposition, facility_name]
    ]) AS part
    FROM stay WHERE ccs_procedure_code = 105
)
WHERE part[2] IS NOT NULL AND part[3] IS NOT NULL GROUP BY ALL

WITH checked AS (
    SELECT *, list_distinct([
        if(days IS NULL, 'length_of_stay', NULL),
        if(facility_id IS NULL, 'facility_id', NULL),
        if(apr_drg_code IS NULL, 'apr_drg_code', NULL),
        if(apr_mdc_code IS NULL, 'apr_mdc_code', NULL),
        if(apr_severity_of_illness_code IS NULL, 'apr_severity_of_illness_code', NULL)
    ]) AS failed
    FROM stay
)
SELECT discharge_year, facility_id, count(*) AS stays, count(*) FILTER (len(failed) > 0) AS bad_stays,
    list_sort(list_distinct(flatten(list(failed)))) AS reasons,
    min(row_id) FILTER (len(failed) > 0) AS first_bad_row_id
FROM checked GROUP BY ALL HAVING bad_stays > 0

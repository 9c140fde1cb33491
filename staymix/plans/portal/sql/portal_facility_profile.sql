SELECT discharge_year, facility_id, apr_drg_code, count(*) AS stays,
    count(*) FILTER (patient_disposition = 'Expired') AS deaths, avg(days) AS mean_days,
    sum(days)::BIGINT AS total_days, quantile_cont(days, 0.05) AS p05_days, quantile_cont(days, 0.25) AS p25_days,
    quantile_cont(days, 0.5) AS p50_days, quantile_cont(days, 0.75) AS p75_days, quantile_cont(days, 0.95) AS p95_days
FROM (
    SELECT *, if(length_of_stay = '120 +', 120, TRY_CAST(regexp_extract(length_of_stay, '^[0-9]{1,9}$') AS INT)) AS days
    FROM catalogued_record
)
WHERE facility_id IS NOT NULL AND apr_drg_code IS NOT NULL AND days IS NOT NULL GROUP BY ALL

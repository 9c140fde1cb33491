WITH sourced AS (
    SELECT discharge_year, facility_id, apr_drg_code, 'portal' AS source, length_of_stay, patient_disposition
    FROM discharges ANTI JOIN saved_extracts USING (discharge_year, facility_id) WHERE facility_id IS NOT NULL
    UNION ALL
    SELECT discharge_year, facility_id,
        TRY_CAST(regexp_extract(cells['apr_drg_code'], '^([0-9]{1,9})(\.0)?$', 1) AS INT),
        'saved', cells['length_of_stay'], cells['patient_disposition']
    FROM good_line SEMI JOIN discharges USING (discharge_year, facility_id)
)
SELECT discharge_year, facility_id, apr_drg_code, source, count(*) AS stays,
    count(*) FILTER (patient_disposition = 'Expired') AS deaths,
    avg(if(length_of_stay = '120 +', 120, TRY_CAST(regexp_extract(length_of_stay, '^[0-9]{1,9}$') AS INT))) AS mean_days
FROM sourced GROUP BY ALL

WITH RECURSIVE page AS (
    SELECT * FROM response WHERE objects IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_tag, facility_id, page_offset ORDER BY response_id) = 1
),
walk(dataset_tag, facility_id, page_offset) AS (
    SELECT DISTINCT dataset_tag, facility_id, 0::BIGINT FROM portal_pages
    UNION ALL
    SELECT dataset_tag, facility_id, page_offset + page_limit FROM walk NATURAL JOIN page
    WHERE page_limit >= 1 AND len(objects) >= page_limit
),
downloaded AS (
    SELECT page.dataset_tag, page.facility_id,
        TRY_CAST(regexp_extract(record ->> 'apr_drg_code', '^([0-9]{1,9})(\.0)?$', 1) AS INT) AS drg,
        if(length_of_stay = '120 +', 120, TRY_CAST(regexp_extract(length_of_stay, '^[0-9]{1,9}$') AS INT)) AS days,
        coalesce(drg + days >= 0 AND regexp_full_match(record ->> 'apr_mdc_code', '[0-9]{1,9}(\.0)?')
            AND regexp_full_match(record ->> 'apr_severity_of_illness_code', '[0-9]{1,9}(\.0)?'), false) AS is_readable,
        patient_disposition
    FROM walk NATURAL JOIN page JOIN portal_record USING (response_id)
    WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY page.dataset_tag, page.facility_id, row_id ORDER BY page_offset DESC, record_no DESC
    ) = 1
),
outcome AS (
    SELECT dataset_tag, discharge_year, facility_id,
        CASE WHEN resume_offset IS NOT NULL THEN 'incomplete' WHEN is_readable IS NULL THEN 'empty'
             WHEN is_readable THEN 'profiled' ELSE 'rejected' END AS status,
        resume_offset
    FROM (
        SELECT dataset_tag, facility_id, max(page_offset) FILTER (objects IS NULL OR page_limit < 1) AS resume_offset
        FROM walk NATURAL LEFT JOIN page GROUP BY ALL
    )
    NATURAL JOIN dataset_catalog
    NATURAL LEFT JOIN (SELECT dataset_tag, facility_id, bool_and(is_readable) AS is_readable FROM downloaded GROUP BY ALL)
)
SELECT * FROM outcome NATURAL LEFT JOIN (
    SELECT dataset_tag, facility_id, 'profiled' AS status, drg AS apr_drg_code, count(*) AS stays,
        count(*) FILTER (patient_disposition = 'Expired') AS deaths, avg(days) AS mean_days,
        quantile_cont(days, 0.5) AS median_days
    FROM downloaded GROUP BY ALL
)

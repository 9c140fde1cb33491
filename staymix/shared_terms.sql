WITH
-- Stays with their length read both ways, and the death flag.
stay AS (
    SELECT *,
        CASE WHEN length_of_stay = '120 +' THEN 120
             ELSE TRY_CAST(regexp_extract(length_of_stay, '^[0-9]{1,9}$') AS INT) END AS days,
        TRY_CAST(regexp_extract(length_of_stay, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS known_days,
        (patient_disposition IS NOT DISTINCT FROM 'Expired')::INT AS died
    FROM discharges
),
prepared_stay AS (
    SELECT * EXCLUDE (days, known_days, died),
        days AS length_of_stay_number,
        right('0000' || facility_id, 4) || ' - ' || coalesce(facility_name, 'nan') AS facility_id_with_description,
        right('0000' || apr_drg_code, 4) || ' - ' || coalesce(apr_drg_description, 'nan')
            AS apr_drg_code_with_description,
        right('0000' || apr_mdc_code, 4) || ' - ' || coalesce(apr_mdc_description, 'nan')
            AS apr_mdc_code_with_description,
        right('0' || apr_severity_of_illness_code, 1) || ' - ' || coalesce(apr_severity_of_illness_description, 'nan')
            AS apr_severity_of_illness_code_with_description,
        died = 1 AS in_hospital_mortality
    FROM stay
),

-- Facility ids with the group that shared names lead to.
facility_identity AS (
    WITH RECURSIVE named AS (
        SELECT facility_id AS id, nullif(facility_name, '') AS name, count(*) AS stays
        FROM discharges WHERE facility_id IS NOT NULL GROUP BY ALL
    ),
    reached(facility_id, id) AS (
        SELECT DISTINCT id, id FROM named
        UNION
        SELECT facility_id, b.id FROM reached JOIN named a USING (id) JOIN named b ON a.name = b.name
    )
    SELECT facility_id, min(id) AS group_id, count(DISTINCT id) AS group_ids, count(DISTINCT name) AS group_names,
        sum(stays)::BIGINT AS group_stays
    FROM reached JOIN named USING (id) GROUP BY ALL
),

-- Stays after all updates.
newest_update AS (
    SELECT * FROM discharge_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY updated_at DESC, update_id DESC) = 1
),
merged_stay AS (
    SELECT *,
        CASE WHEN length_of_stay = '120 +' THEN 120
             ELSE TRY_CAST(regexp_extract(length_of_stay, '^[0-9]{1,9}$') AS INT) END AS days,
        (patient_disposition IS NOT DISTINCT FROM 'Expired')::INT AS died
    FROM (
        SELECT *, 'unchanged' AS origin FROM discharges ANTI JOIN newest_update USING (row_id)
        UNION ALL
        SELECT * EXCLUDE (update_id, updated_at, received_at, withdrawn),
            if(row_id IN (SELECT row_id FROM discharges), 'replaced', 'added')
        FROM newest_update WHERE NOT withdrawn
    )
),

-- Portal responses, with null objects if unusable, and their records.
response AS (
    SELECT * EXCLUDE (items),
        CASE WHEN len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0 THEN items END
            AS objects
    FROM (
        SELECT * EXCLUDE (body),
            CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                 THEN json_extract(TRY_CAST(body AS JSON), '$[*]') END AS items
        FROM portal_pages
    )
),
portal_record AS (
    SELECT response_id, dataset_tag, record_no, record, record ->> ':id' AS row_id,
        TRY_CAST(regexp_extract(record ->> 'facility_id', '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS facility_id,
        TRY_CAST(regexp_extract(COLUMNS('_code$|_year$'), '^([0-9]+)(\.0)?$', 1) AS INT),
        COLUMNS('_name$|_group$|gender|_stay$|_week$|_disposition$|_description$|_mortality$|_payment_1$')
    FROM (
        SELECT *, unnest(json_transform(record, '{
            "discharge_year": "VARCHAR", "facility_name": "VARCHAR", "age_group": "VARCHAR", "gender": "VARCHAR",
            "length_of_stay": "VARCHAR", "admit_day_of_week": "VARCHAR", "patient_disposition": "VARCHAR",
            "ccs_procedure_code": "VARCHAR", "apr_drg_code": "VARCHAR", "apr_drg_description": "VARCHAR",
            "apr_mdc_code": "VARCHAR", "apr_mdc_description": "VARCHAR", "apr_severity_of_illness_code": "VARCHAR",
            "apr_severity_of_illness_description": "VARCHAR", "apr_risk_of_mortality": "VARCHAR",
            "source_of_payment_1": "VARCHAR"}'))
        FROM (
            SELECT response_id, dataset_tag, unnest(objects) AS record, generate_subscripts(objects, 1) AS record_no
            FROM response
        )
    )
),
latest_record AS (
    SELECT * FROM portal_record WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY response_id DESC, record_no DESC) = 1
),
catalogued_record AS (
    SELECT * FROM (SELECT * EXCLUDE (discharge_year) FROM portal_record) JOIN dataset_catalog USING (dataset_tag)
    WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY response_id DESC, record_no DESC) = 1
),

-- The good lines of saved extracts, each with a map from column name to text.
split_line AS (
    SELECT * EXCLUDE (csv_line),
        list_transform(
            regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM saved_extracts
    WHERE regexp_full_match(csv_line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
),
good_line AS (
    SELECT * FROM (
        SELECT facility_id, discharge_year, line.line_no,
            map(header.fields, list_transform(header.fields, lambda name, place: nullif(line.fields[place], '')))
                AS cells
        FROM split_line line JOIN split_line header USING (facility_id, discharge_year)
        WHERE header.line_no = 0 AND line.line_no <> 0 AND len(line.fields) = len(header.fields)
    ) WHERE cells[':id'] IS NOT NULL
),

-- Drug mixes within each state, and over all rows under a null state.
claim AS (
    SELECT * FROM prescriptions WHERE npi IS NOT NULL AND generic_name IS NOT NULL AND total_claim_count > 0
),
scoped_claim AS (
    SELECT nppes_provider_state AS state, * FROM claim WHERE nppes_provider_state IS NOT NULL
    UNION ALL
    SELECT NULL, * FROM claim
),
mix_share AS (
    SELECT state, npi, generic_name, min(specialty_desc) AS specialty, sum(total_claim_count) AS claims,
        claims / sum(claims) OVER (PARTITION BY state, npi) AS share
    FROM scoped_claim GROUP BY state, npi, generic_name
),
mix AS (
    SELECT state, npi, min(specialty) AS specialty, sum(claims) AS claims, count(*) AS generics,
        sum(share * share) AS square
    FROM mix_share GROUP BY state, npi
),
state_probe AS (
    SELECT state, first(npi ORDER BY claims DESC, npi) AS npi
    FROM mix WHERE specialty = 'Psychiatry & Neurology' GROUP BY state
),
state_pair AS NOT MATERIALIZED (
    SELECT a.state, a.npi AS npi_a, b.npi AS npi_b, a.specialty AS specialty_a, b.specialty AS specialty_b,
        least(a.generics, b.generics) AS fewest_generics, coalesce(shared, 0) AS shared_generics,
        round(sqrt(greatest(a.square + b.square - 2 * coalesce(dot, 0), 0)), 6) AS distance
    FROM mix a JOIN mix b ON a.state = b.state
    LEFT JOIN (
        SELECT state, a.npi AS npi_a, b.npi AS npi_b, sum(a.share * b.share) AS dot, count(*) AS shared
        FROM mix_share a JOIN mix_share b USING (state, generic_name) GROUP BY ALL
    ) overlap ON overlap.state = a.state AND overlap.npi_a = a.npi AND overlap.npi_b = b.npi
)

SELECT facility_id, discharge_year, line_no, cells[':id'] AS row_id, cells['facility_name'] AS facility_name,
    cells['age_group'] AS age_group, cells['gender'] AS gender, cells['length_of_stay'] AS length_of_stay,
    cells['admit_day_of_week'] AS admit_day_of_week, cells['patient_disposition'] AS patient_disposition,
    codes['ccs_procedure_code'] AS ccs_procedure_code,
    codes['apr_drg_code'] AS apr_drg_code, cells['apr_drg_description'] AS apr_drg_description,
    codes['apr_mdc_code'] AS apr_mdc_code, cells['apr_mdc_description'] AS apr_mdc_description,
    codes['apr_severity_of_illness_code'] AS apr_severity_of_illness_code,
    cells['apr_severity_of_illness_description'] AS apr_severity_of_illness_description,
    cells['apr_risk_of_mortality'] AS apr_risk_of_mortality, cells['source_of_payment_1'] AS source_of_payment_1
FROM (
    SELECT *, map(map_keys(cells), list_transform(
        map_values(cells), lambda cell: TRY_CAST(regexp_extract(cell, '^([0-9]+)(\.0)?$', 1) AS INT)
    )) AS codes
    FROM good_line
)

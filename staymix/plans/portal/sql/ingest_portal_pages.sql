SELECT row_id, discharge_year, facility_id, facility_name, age_group, gender, length_of_stay, admit_day_of_week,
    patient_disposition, ccs_procedure_code, apr_drg_code, apr_drg_description, apr_mdc_code, apr_mdc_description,
    apr_severity_of_illness_code, apr_severity_of_illness_description, apr_risk_of_mortality, source_of_payment_1,
    dataset_tag, response_id
FROM latest_record

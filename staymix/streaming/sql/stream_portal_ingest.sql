SELECT row_id, response_id, dataset_tag, facility_id, apr_drg_code, length_of_stay, patient_disposition
FROM latest_record

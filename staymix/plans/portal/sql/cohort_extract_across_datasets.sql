SELECT row_id, discharge_year, facility_id, facility_name, age_group, gender, length_of_stay, admit_day_of_week,
    patient_disposition
FROM catalogued_record WHERE ccs_procedure_code = 105

SELECT row_id, discharge_year, facility_id, facility_name, age_group, gender, patient_disposition, days
FROM stay WHERE ccs_procedure_code = 105 AND days <= 40
UNION ALL BY NAME
SELECT NULL AS row_id FROM stay WHERE ccs_procedure_code = 105 AND (days > 40 OR days IS NULL)

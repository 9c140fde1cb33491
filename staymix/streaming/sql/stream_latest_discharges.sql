SELECT row_id, update_id, updated_at, withdrawn, discharge_year, facility_id, length_of_stay, patient_disposition,
    versions, first_updated_at
FROM newest_update NATURAL JOIN (
    SELECT row_id, count(DISTINCT update_id) AS versions, min(updated_at) AS first_updated_at
    FROM discharge_updates GROUP BY row_id
)

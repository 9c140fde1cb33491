WITH shown AS (
    SELECT row_id, discharge_year, facility_name, apr_drg_description, length_of_stay, patient_disposition,
        source_of_payment_1, record ->> 'emergency_entry' AS emergency_entry
    FROM catalogued_record
)
SELECT 'hospital' AS search_name, * FROM shown WHERE facility_name = (
    SELECT facility_name FROM shown WHERE facility_name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
UNION ALL
SELECT 'deaths', * FROM shown WHERE patient_disposition = 'Expired'
UNION ALL
SELECT 'emergency_medicare', * FROM shown WHERE emergency_entry = 'true' AND source_of_payment_1 = 'Medicare'

SELECT facility_id, facility_name, count(*) AS stays, min(discharge_year) AS first_year,
    max(discharge_year) AS last_year, count(*) OVER (PARTITION BY facility_id) AS names_of_id,
    count(*) OVER (PARTITION BY facility_name) AS ids_of_name,
    row_number() OVER (PARTITION BY facility_id ORDER BY last_year DESC, stays DESC, facility_name) = 1 AS is_current
FROM discharges WHERE facility_id IS NOT NULL AND facility_name IS NOT NULL GROUP BY facility_id, facility_name

SELECT discharge_year,
    row_number() OVER (PARTITION BY discharge_year ORDER BY count(*) DESC, facility_id NULLS LAST)::INT AS size_rank,
    facility_id, count(*) AS stays, count(*) OVER (PARTITION BY discharge_year) AS facilities
FROM discharges GROUP BY discharge_year, facility_id QUALIFY size_rank <= 5

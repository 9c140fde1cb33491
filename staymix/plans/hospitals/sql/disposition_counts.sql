SELECT discharge_year, patient_disposition, count(*) AS stays,
    sum(stays) OVER (PARTITION BY discharge_year)::BIGINT AS year_stays, stays / year_stays AS share
FROM discharges GROUP BY discharge_year, patient_disposition

SELECT discharge_year, facility_id, apr_drg_code, count(*) AS stays,
    count(*) FILTER (age_group = '0 to 17') AS age_0_17,
    count(*) FILTER (age_group = '18 to 29') AS age_18_29,
    count(*) FILTER (age_group = '30 to 49') AS age_30_49,
    count(*) FILTER (age_group = '50 to 69') AS age_50_69,
    count(*) FILTER (age_group = '70 or Older') AS age_70_up,
    count(age_group) - age_0_17 - age_18_29 - age_30_49 - age_50_69 - age_70_up AS age_other,
    count(*) FILTER (apr_severity_of_illness_code = 0) AS severity_0,
    count(*) FILTER (apr_severity_of_illness_code = 1) AS severity_1,
    count(*) FILTER (apr_severity_of_illness_code = 2) AS severity_2,
    count(*) FILTER (apr_severity_of_illness_code = 3) AS severity_3,
    count(*) FILTER (apr_severity_of_illness_code = 4) AS severity_4,
    count(*) FILTER (apr_severity_of_illness_code NOT BETWEEN 0 AND 4) AS severity_other,
    count(*) FILTER (apr_risk_of_mortality = 'Minor') AS risk_minor,
    count(*) FILTER (apr_risk_of_mortality = 'Moderate') AS risk_moderate,
    count(*) FILTER (apr_risk_of_mortality = 'Major') AS risk_major,
    count(*) FILTER (apr_risk_of_mortality = 'Extreme') AS risk_extreme,
    count(*) FILTER (apr_risk_of_mortality = 'Unknown') AS risk_unknown,
    count(apr_risk_of_mortality) - risk_minor - risk_moderate - risk_major - risk_extreme - risk_unknown AS risk_other,
    count(*) FILTER (gender = 'F') AS gender_f,
    count(*) FILTER (gender = 'M') AS gender_m,
    count(*) FILTER (gender = 'U') AS gender_u,
    count(gender) - gender_f - gender_m - gender_u AS gender_other
FROM discharges WHERE facility_id IS NOT NULL AND apr_drg_code IS NOT NULL
GROUP BY discharge_year, facility_id, apr_drg_code

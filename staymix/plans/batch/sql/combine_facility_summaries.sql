WITH paid AS (
    SELECT discharge_year, facility_id, apr_drg_code, coalesce(list_position([
        'Medicare', 'Medicaid', 'Private Health Insurance', 'Blue Cross/Blue Shield', 'Self-Pay',
        'Managed Care, Unspecified', 'Federal/State/Local/VA', 'Department of Corrections', 'Miscellaneous/Other'
    ], source_of_payment_1), 0) AS payer, count(*) AS stays
    FROM discharges WHERE facility_id IS NOT NULL AND apr_drg_code IS NOT NULL AND source_of_payment_1 IS NOT NULL
    GROUP BY ALL
),
cell AS (
    SELECT * REPLACE (coalesce(stays, 0) AS stays)
    FROM (SELECT DISTINCT discharge_year, facility_id, apr_drg_code FROM paid)
    NATURAL JOIN (SELECT DISTINCT discharge_year, facility_id, payer FROM paid) NATURAL LEFT JOIN paid
)
SELECT discharge_year, facility_id, apr_drg_code,
    max(stays) FILTER (payer = 1) AS medicare, max(stays) FILTER (payer = 2) AS medicaid,
    max(stays) FILTER (payer = 3) AS private_insurance, max(stays) FILTER (payer = 4) AS blue_cross,
    max(stays) FILTER (payer = 5) AS self_pay, max(stays) FILTER (payer = 6) AS managed_care,
    max(stays) FILTER (payer = 7) AS government, max(stays) FILTER (payer = 8) AS corrections,
    max(stays) FILTER (payer = 9) AS miscellaneous, max(stays) FILTER (payer = 0) AS unlisted
FROM cell GROUP BY ALL

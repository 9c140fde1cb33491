WITH saved_file AS (
    SELECT DISTINCT discharge_year, facility_id, EXISTS (
        FROM discharges d WHERE d.discharge_year = s.discharge_year AND d.facility_id = s.facility_id
    ) AS refreshed
    FROM saved_extracts s
),
earlier AS (
    SELECT discharge_year, facility_id, cells[':id'] AS row_id,
        arg_max([cells['length_of_stay'], cells['patient_disposition'], cells['source_of_payment_1']], line_no) AS was
    FROM good_line GROUP BY ALL
),
later AS (
    SELECT discharge_year, facility_id, row_id,
        [nullif(length_of_stay, ''), nullif(patient_disposition, ''), nullif(source_of_payment_1, '')] AS became
    FROM discharges
    UNION ALL
    SELECT earlier.* FROM earlier NATURAL JOIN saved_file WHERE NOT refreshed
)
SELECT discharge_year, facility_id, refreshed, count(was) AS stays_before, count(became) AS stays_after,
    count(became) FILTER (was IS NULL) AS added, count(was) FILTER (became IS NULL) AS removed,
    count(was) FILTER (became IS NOT NULL AND was IS DISTINCT FROM became) AS changed
FROM saved_file NATURAL LEFT JOIN (FROM earlier NATURAL FULL JOIN later) GROUP BY ALL

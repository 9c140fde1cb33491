SELECT row_number() OVER (ORDER BY specialty_desc, npi) - 1 AS matrix_position, npi, specialty_desc,
    coalesce(sum(total_claim_count), 0)::BIGINT AS total_claim_count, count(*) AS drug_count
FROM prescriptions WHERE npi IS NOT NULL AND specialty_desc IS NOT NULL GROUP BY npi, specialty_desc

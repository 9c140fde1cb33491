SELECT state AS nppes_provider_state, npi_a AS npi,
    row_number() OVER (PARTITION BY state, npi_a ORDER BY distance, specialty_b NULLS LAST, npi_b)::INT
        AS neighbour_rank,
    npi_b AS neighbour_npi, specialty_b AS neighbour_specialty, distance
FROM state_pair QUALIFY neighbour_rank <= 40

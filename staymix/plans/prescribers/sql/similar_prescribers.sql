SELECT state AS nppes_provider_state, npi_a AS probe_npi,
    row_number() OVER (PARTITION BY state ORDER BY distance, specialty_b NULLS LAST, npi_b)::INT AS neighbour_rank,
    npi_b AS npi, specialty_b AS specialty_desc, distance
FROM state_pair JOIN state_probe USING (state) WHERE npi_a = state_probe.npi QUALIFY neighbour_rank <= 40

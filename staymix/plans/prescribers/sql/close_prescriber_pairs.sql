SELECT state AS nppes_provider_state, npi_a, npi_b, distance, shared_generics
FROM state_pair WHERE npi_a < npi_b AND fewest_generics >= 5 AND distance <= 0.1

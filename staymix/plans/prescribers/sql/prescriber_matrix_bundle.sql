SELECT npi_a, npi_b, specialty_a, specialty_b, distance FROM state_pair WHERE state = 'DC' AND npi_a < npi_b

SELECT p.* FROM prescriptions p JOIN state_probe ON nppes_provider_state = state AND p.npi = state_probe.npi

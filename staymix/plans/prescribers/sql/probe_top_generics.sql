SELECT state AS nppes_provider_state, npi,
    row_number() OVER (PARTITION BY state ORDER BY claims DESC, generic_name)::INT AS generic_rank,
    generic_name, claims::BIGINT AS claims
FROM mix_share JOIN state_probe USING (state, npi) QUALIFY generic_rank <= 16

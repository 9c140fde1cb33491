SELECT npi, row_number() OVER (PARTITION BY npi ORDER BY claims DESC, generic_name)::INT AS generic_rank,
    generic_name, claims::BIGINT AS claims
FROM mix_share WHERE state IS NULL QUALIFY generic_rank <= 16

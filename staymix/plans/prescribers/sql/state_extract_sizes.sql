SELECT nppes_provider_state, count(*) AS claim_rows, count(DISTINCT npi) AS prescribers,
    count(DISTINCT drug_name) AS drugs, count(DISTINCT generic_name) AS generics,
    count(nppes_provider_state) BETWEEN 1 AND 49999 AS fits_one_request
FROM prescriptions GROUP BY ALL

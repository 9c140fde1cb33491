WITH cell AS (
    SELECT npi, drug_name, coalesce(sum(total_claim_count), 0)::BIGINT AS claims
    FROM prescriptions WHERE npi IS NOT NULL AND drug_name IS NOT NULL GROUP BY ALL
)
SELECT drug_name, (row_number() OVER (ORDER BY drug_name) - 1)::INT AS column_position, table_rows,
    count(*) FILTER (claims <> 0) AS nonzero_cells, sum(claims)::BIGINT AS total_claims,
    greatest(max(claims), if(count(*) < table_rows, 0, NULL)) AS largest_cell
FROM cell, (SELECT count(DISTINCT npi) AS table_rows FROM cell) GROUP BY drug_name, table_rows

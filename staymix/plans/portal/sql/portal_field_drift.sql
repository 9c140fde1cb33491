WITH field AS (
    SELECT dataset_tag, entry.key AS field_name, entry.type AS kind FROM portal_record, json_each(record) entry
)
SELECT dataset_tag, field_name, records, count(*) FILTER (kind = 'VARCHAR') AS as_string,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS as_number, count(*) FILTER (kind = 'NULL') AS as_null,
    count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS as_other, max(records) - count(kind) AS absent
FROM (SELECT dataset_tag, count(*) AS records FROM portal_record GROUP BY ALL)
JOIN (SELECT DISTINCT field_name FROM field) ON true
NATURAL LEFT JOIN field GROUP BY ALL

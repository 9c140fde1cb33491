SELECT discharge_year::INT AS discharge_year, column_name, count(*) AS stays, count(cell) AS present,
    count(*) FILTER (cell = '') AS empty_text, count(DISTINCT cell) AS distinct_values,
    count(cell) / count(*) AS present_share
FROM (SELECT COLUMNS(*)::VARCHAR FROM discharges)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (discharge_year))))
GROUP BY ALL

WITH types AS (
    SELECT column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS type_name
    FROM (DESCRIBE tenant_rows)
), filled AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM tenant_rows) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, type_name, (SELECT count(*) FROM tenant_rows) AS row_count,
       (SELECT count(*) FROM tenant_rows) - count(cell) AS null_count,
       max(CASE WHEN type_name = 'string' THEN length(cell) END)::INT AS max_length
FROM types LEFT JOIN filled USING (column_name)
GROUP BY column_name, type_name

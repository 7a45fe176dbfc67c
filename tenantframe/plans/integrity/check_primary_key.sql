SELECT min(row_id) AS first_row_id, tenant_id, ref_code, count(*) AS row_count,
       CASE WHEN ref_code IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem
FROM tenant_rows
GROUP BY tenant_id, ref_code
HAVING ref_code IS NULL OR count(*) > 1

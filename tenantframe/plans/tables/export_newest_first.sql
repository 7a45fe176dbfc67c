SELECT row_id, tenant_id, row_version, row_number() OVER (ORDER BY row_version DESC, row_id) AS row_no
FROM tenant_rows

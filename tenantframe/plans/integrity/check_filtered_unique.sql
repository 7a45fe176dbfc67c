SELECT row_id, tenant_id, ref_code, min(row_id) OVER alike AS first_row_id, count(*) OVER alike AS row_count
FROM tenant_rows
WHERE row_state = 'active'
WINDOW alike AS (
    PARTITION BY tenant_id, translate(rtrim(ref_code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
QUALIFY row_count > 1

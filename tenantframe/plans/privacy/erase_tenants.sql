WITH leaving AS (
    SELECT tenant_id FROM tenants WHERE erase_requested_at IS NOT NULL
), held(table_name, tenant_id, row_id) AS (
    SELECT 'tenants', tenant_id, NULL FROM tenants
    UNION ALL SELECT 'tenant_rows', tenant_id, NULL FROM tenant_rows
    UNION ALL SELECT 'logins', tenant_id, NULL FROM logins
    UNION ALL SELECT 'session_details', tenant_id, NULL FROM session_details
    UNION ALL SELECT 'row_writes', tenant_id, row_id FROM row_writes
    UNION ALL SELECT 'api_requests', tenant_id, row_id FROM api_requests
), charged AS (
    SELECT table_name, coalesce(l.tenant_id, r.tenant_id) AS charged_to
    FROM held h
    LEFT JOIN leaving l ON l.tenant_id = h.tenant_id
    LEFT JOIN (SELECT * FROM tenant_rows SEMI JOIN leaving USING (tenant_id)) r ON r.row_id = h.row_id
)
SELECT *,
       (SELECT count(*) FROM charged c WHERE c.table_name = t.table_name AND charged_to = tenant_id) AS removed_rows,
       (SELECT count(*) FROM charged c WHERE c.table_name = t.table_name AND charged_to IS NULL) AS table_rows_left
FROM (
    SELECT tenant_id,
           unnest(['tenants', 'tenant_rows', 'logins', 'session_details', 'row_writes', 'api_requests']) AS table_name
    FROM leaving
) t

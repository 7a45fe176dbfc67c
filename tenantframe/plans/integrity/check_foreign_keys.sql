SELECT * FROM (
    SELECT 'rows_tenant' AS link_name, row_id AS child_id, tenant_id AS missing_id
    FROM tenant_rows ANTI JOIN tenants USING (tenant_id)
    UNION
    SELECT 'rows_parent', c.row_id, c.parent_row_id
    FROM tenant_rows c ANTI JOIN tenant_rows p ON p.row_id = c.parent_row_id AND p.tenant_id = c.tenant_id
    UNION
    SELECT 'tenants_shard', tenant_id, shard_id FROM tenants ANTI JOIN shards USING (shard_id)
    UNION
    SELECT 'sessions_login', session_id, login_id FROM session_details ANTI JOIN logins USING (login_id)
    UNION
    SELECT 'requests_row', request_id, row_id FROM api_requests ANTI JOIN tenant_rows USING (row_id)
)
WHERE missing_id IS NOT NULL

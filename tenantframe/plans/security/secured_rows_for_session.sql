SELECT row_id, tenant_id, shard_id, content_text, row_version
FROM tenant_rows
WHERE tenant_id = (
    SELECT tenant_id FROM session_details
    WHERE NOT read_all AND login_id IS NOT NULL AND tenant_id IS NOT NULL
    ORDER BY session_id LIMIT 1
)

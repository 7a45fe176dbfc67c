SELECT row_id, tenant_id, shard_id, content_text, row_version,
       CASE WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END AS outcome, reason
FROM (
    SELECT *, CASE WHEN tenant_id NOT IN (SELECT tenant_id FROM tenants) THEN 'unknown_tenant'
                   WHEN shard_id NOT IN (SELECT shard_id FROM shards) THEN 'unknown_shard'
                   WHEN quantity < 0 THEN 'negative_quantity' END AS reason
    FROM tenant_rows
)

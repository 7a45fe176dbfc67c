SELECT DISTINCT write_id, w.tenant_id, s.shard_id,
       CASE WHEN w.tenant_id IS NULL THEN 'no_tenant' WHEN t.tenant_id IS NULL THEN 'unknown_tenant'
            WHEN s.shard_id IS NULL THEN 'no_shard' ELSE 'routed' END AS outcome
FROM row_writes w LEFT JOIN tenants t ON t.tenant_id = w.tenant_id LEFT JOIN shards s ON s.shard_id = t.shard_id

SELECT tenant_id, (SELECT count(*) FROM tenant_rows r WHERE r.tenant_id = t.tenant_id) AS row_count,
       shard_id AS from_shard_id
FROM tenants t SEMI JOIN shards USING (shard_id)

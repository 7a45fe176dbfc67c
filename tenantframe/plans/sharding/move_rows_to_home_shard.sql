SELECT row_id, r.tenant_id, r.shard_id AS old_shard_id, coalesce(s.shard_id, r.shard_id) AS shard_id, row_version,
       CASE WHEN s.shard_id IS NULL THEN 'no_home' WHEN s.shard_id = r.shard_id THEN 'in_place'
            ELSE 'moved' END AS outcome
FROM tenant_rows r LEFT JOIN tenants t ON t.tenant_id = r.tenant_id LEFT JOIN shards s ON s.shard_id = t.shard_id

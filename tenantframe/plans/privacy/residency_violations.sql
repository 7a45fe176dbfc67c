SELECT row_id, r.tenant_id, r.shard_id,
       translate(trim(t.jurisdiction, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS required_in,
       translate(trim(s.jurisdiction, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS stored_in
FROM tenant_rows r LEFT JOIN tenants t ON t.tenant_id = r.tenant_id LEFT JOIN shards s ON s.shard_id = r.shard_id
WHERE required_in IS DISTINCT FROM stored_in

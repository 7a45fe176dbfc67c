SELECT tenant_id,
       t.jurisdiction IS NOT NULL
           AND translate(trim(t.jurisdiction, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               IS DISTINCT FROM
               translate(trim(s.jurisdiction, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS misplaced,
       (SELECT count(*) FROM tenant_rows r WHERE r.tenant_id = t.tenant_id) AS row_count,
       t.shard_id AS from_shard_id
FROM tenants t LEFT JOIN shards s USING (shard_id)

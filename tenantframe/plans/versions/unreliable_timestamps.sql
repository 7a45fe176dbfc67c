SELECT row_id, shard_id, updated_at,
       max(updated_at) OVER (
           PARTITION BY shard_id ORDER BY row_version GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS floor_at
FROM tenant_rows
QUALIFY updated_at < floor_at

SELECT shard_id, count(*) FILTER (allowed) AS visible_rows, count(*) FILTER (NOT allowed) AS hidden_rows
FROM (
    SELECT shard_id, tenant_id IN (SELECT tenant_id FROM tenants WHERE erase_requested_at IS NULL) AS allowed
    FROM tenant_rows
)
GROUP BY shard_id

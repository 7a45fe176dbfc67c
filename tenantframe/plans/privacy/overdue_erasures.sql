SELECT *, CASE WHEN rows_held = 0 THEN 'cleared' WHEN due_at < TIMESTAMP '2024-03-18' THEN 'overdue'
               ELSE 'pending' END AS erasure_state
FROM (
    SELECT tenant_id, erase_requested_at + INTERVAL 720 HOUR AS due_at,
           (SELECT count(*) FROM tenant_rows r WHERE r.tenant_id = t.tenant_id) AS rows_held,
           (SELECT count(DISTINCT r.shard_id) FROM tenant_rows r WHERE r.tenant_id = t.tenant_id) AS shards_holding,
           (SELECT count(DISTINCT request_id) FROM api_requests q
            WHERE q.tenant_id = t.tenant_id AND requested_at > erase_requested_at) AS requests_since
    FROM tenants t WHERE erase_requested_at IS NOT NULL
)

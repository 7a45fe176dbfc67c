SELECT *, (sum(requests) OVER (PARTITION BY shard_id, window_start))::BIGINT AS shard_requests
FROM (
    SELECT shard_id, date_trunc('hour', requested_at) AS window_start, tenant_id,
           count(DISTINCT request_id) AS requests
    FROM api_requests
    WHERE tenant_id IS NOT NULL AND received_at <= requested_at + INTERVAL 1 HOUR
    GROUP BY ALL
)
QUALIFY shard_requests >= 20 AND requests < shard_requests AND 2 * requests > shard_requests

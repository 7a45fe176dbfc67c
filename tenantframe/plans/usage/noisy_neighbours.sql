SELECT *, (sum(requests) OVER shard_day)::BIGINT AS shard_requests, requests / shard_requests AS load_share,
       count(*) OVER shard_day - 1 AS neighbours
FROM (
    SELECT shard_id, requested_at::DATE AS load_day, tenant_id, count(DISTINCT request_id) AS requests
    FROM api_requests WHERE tenant_id IS NOT NULL GROUP BY ALL
)
WINDOW shard_day AS (PARTITION BY shard_id, load_day)
QUALIFY neighbours > 0 AND 2 * requests > shard_requests

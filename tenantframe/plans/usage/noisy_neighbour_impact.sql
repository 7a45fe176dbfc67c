WITH once AS (
    SELECT DISTINCT *, requested_at::DATE AS load_day FROM api_requests WHERE tenant_id IS NOT NULL
), shares AS (
    SELECT *, 2 * count(*) OVER (PARTITION BY shard_id, load_day, tenant_id)
              > count(*) OVER (PARTITION BY shard_id, load_day) AS is_noisy
    FROM once
), sorted AS (
    SELECT *, bool_or(is_noisy) OVER (PARTITION BY shard_id, load_day) AND NOT is_noisy AS crowded FROM shares
)
SELECT tenant_id, count(*) FILTER (crowded) AS crowded_requests, count(*) FILTER (NOT crowded) AS calm_requests,
       avg(duration_ms) FILTER (crowded) AS crowded_mean_ms, avg(duration_ms) FILTER (NOT crowded) AS calm_mean_ms
FROM sorted
GROUP BY tenant_id
HAVING bool_or(crowded)

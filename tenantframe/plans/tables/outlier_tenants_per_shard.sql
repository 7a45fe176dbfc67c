SELECT *, row_count / avg(row_count) OVER shard AS times_mean
FROM (SELECT shard_id, tenant_id, count(*) AS row_count FROM tenant_rows GROUP BY ALL)
WINDOW shard AS (PARTITION BY shard_id)
QUALIFY row_count * count(*) OVER shard > 2 * sum(row_count) OVER shard

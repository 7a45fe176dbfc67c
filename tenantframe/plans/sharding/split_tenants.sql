SELECT tenant_id, count(*) AS shard_count, sum(held)::BIGINT AS row_count,
       first(shard_id ORDER BY held DESC, shard_id) AS main_shard_id, (sum(held) - max(held))::BIGINT AS stray_rows
FROM (SELECT tenant_id, shard_id, count(*) AS held FROM tenant_rows GROUP BY ALL)
GROUP BY tenant_id
HAVING count(*) > 1

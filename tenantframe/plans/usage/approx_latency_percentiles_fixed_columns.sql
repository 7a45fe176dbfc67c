SELECT shard_id, route, count(DISTINCT request_id) AS requests
FROM api_requests WHERE duration_ms IS NOT NULL GROUP BY ALL

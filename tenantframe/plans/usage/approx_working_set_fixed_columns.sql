SELECT shard_id, requested_at::DATE::VARCHAR AS period_name FROM api_requests
UNION
SELECT shard_id, 'all' FROM api_requests

SELECT tenant_id, plan_name, coalesce(COLUMNS(* EXCLUDE (tenant_id, plan_name)), 0)::BIGINT AS "\0"
FROM (
    FROM (SELECT tenant_id, plan_name FROM tenants)
    LEFT JOIN (
        SELECT tenant_id, count(*) AS stored_rows, sum(strlen(content_text)) AS stored_bytes
        FROM tenant_rows GROUP BY tenant_id
    ) USING (tenant_id)
    LEFT JOIN (
        SELECT tenant_id, count(*) AS requests, sum(duration_ms) AS busy_ms, sum(response_bytes) AS sent_bytes,
               count(DISTINCT requested_at::DATE) AS active_days
        FROM (SELECT DISTINCT * FROM api_requests) GROUP BY tenant_id
    ) USING (tenant_id)
    LEFT JOIN (
        SELECT tenant_id, count(DISTINCT write_id) AS write_count FROM row_writes GROUP BY tenant_id
    ) USING (tenant_id)
)

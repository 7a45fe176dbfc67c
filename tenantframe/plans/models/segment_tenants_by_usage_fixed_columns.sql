SELECT tenant_id, coalesce(sum(made), 0)::BIGINT AS requests, coalesce(max(made), 0) AS peak_minute,
       (SELECT count(*) FROM tenant_rows r WHERE r.tenant_id = t.tenant_id) AS stored_rows
FROM tenants t LEFT JOIN (
    SELECT tenant_id, count(DISTINCT request_id) AS made
    FROM api_requests GROUP BY tenant_id, date_trunc('minute', requested_at)
) USING (tenant_id)
GROUP BY tenant_id

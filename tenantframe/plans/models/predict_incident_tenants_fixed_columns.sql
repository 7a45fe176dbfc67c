SELECT tenant_id, had_incident, count(DISTINCT request_id) AS requests
FROM tenants LEFT JOIN api_requests USING (tenant_id)
GROUP BY ALL

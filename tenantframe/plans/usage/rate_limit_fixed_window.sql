SELECT request_id, tenant_id, date_trunc('minute', requested_at) AS window_start,
       row_number() OVER (PARTITION BY tenant_id, window_start ORDER BY requested_at, request_id) AS request_no,
       (request_no > minute_quota) IS TRUE AS limited
FROM (SELECT DISTINCT * FROM api_requests WHERE tenant_id IS NOT NULL) LEFT JOIN tenants USING (tenant_id)

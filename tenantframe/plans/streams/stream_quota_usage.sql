SELECT tenant_id, window_start, requests,
       CASE WHEN requests > minute_quota THEN requests - greatest(minute_quota, 0) ELSE 0 END AS excess_requests
FROM (
    SELECT tenant_id, date_trunc('minute', requested_at) AS window_start, count(DISTINCT request_id) AS requests
    FROM api_requests WHERE tenant_id IS NOT NULL GROUP BY ALL
) LEFT JOIN tenants USING (tenant_id)

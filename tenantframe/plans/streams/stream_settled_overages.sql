-- Holds for a first run, over any number of micro-batches.
SELECT tenant_id, date_trunc('minute', requested_at) AS window_start, count(DISTINCT request_id) AS requests,
       requests - greatest(min(minute_quota), 0) AS excess_requests
FROM api_requests JOIN tenants USING (tenant_id)
WHERE minute_quota IS NOT NULL
  AND received_at <= requested_at + INTERVAL 48 HOUR
  AND epoch(window_start + INTERVAL 1 MINUTE + INTERVAL 48 HOUR) <= epoch(now())
GROUP BY 1, 2
HAVING excess_requests > 0

-- The bucket's level is counted in sixty-millionths of a token, so that it refills by whole numbers.
WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT request_id, tenant_id, minute_quota::HUGEINT AS quota, row_number() OVER in_order AS turn,
           coalesce(epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER in_order, 60000000) AS waited
    FROM (SELECT DISTINCT * FROM api_requests) JOIN tenants USING (tenant_id)
    WHERE minute_quota > 0
    WINDOW in_order AS (PARTITION BY tenant_id ORDER BY requested_at, request_id)
), levels AS (
    SELECT request_id, tenant_id, turn, quota * 60000000 AS found FROM arrivals WHERE turn = 1
    UNION ALL
    SELECT a.request_id, a.tenant_id, a.turn,
           least(quota * 60000000, found - CASE WHEN found >= 60000000 THEN 60000000 ELSE 0 END + quota * waited)
    FROM levels p JOIN arrivals a ON a.tenant_id = p.tenant_id AND a.turn = p.turn + 1
)
SELECT DISTINCT request_id, tenant_id, (minute_quota <= 0 OR found < 60000000) IS TRUE AS limited
FROM api_requests LEFT JOIN tenants USING (tenant_id) LEFT JOIN levels USING (request_id, tenant_id)
WHERE tenant_id IS NOT NULL

WITH caller AS (
    SELECT tenant_id FROM session_details
    WHERE NOT read_all AND login_id IS NOT NULL AND tenant_id IS NOT NULL
    ORDER BY session_id LIMIT 1
), pairs AS (
    SELECT unnest(['on', 'off', 'dropped']) AS policy_state, route, row_id,
           q.tenant_id AS asking_tenant, r.tenant_id AS owning_tenant
    FROM (SELECT DISTINCT * FROM api_requests) q JOIN tenant_rows r USING (row_id)
)
SELECT policy_state, route, count(*) AS requests, count(DISTINCT row_id) AS rows_served
FROM pairs
WHERE policy_state != 'on' OR (asking_tenant = owning_tenant AND owning_tenant = (SELECT * FROM caller))
GROUP BY ALL

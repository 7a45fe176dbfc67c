WITH used AS (
    SELECT 'requests' AS measure_name, tenant_id, count(DISTINCT request_id) AS usage_count
    FROM api_requests WHERE tenant_id IS NOT NULL GROUP BY tenant_id
    UNION ALL
    SELECT 'rows', tenant_id, count(*) FROM tenant_rows GROUP BY tenant_id
)
SELECT *, row_number() OVER ranked AS rank_no,
       sum(usage_count) OVER ranked / sum(usage_count) OVER measure AS running_share,
       5 * (sum(usage_count) OVER ranked - usage_count) < 4 * sum(usage_count) OVER measure AS in_head
FROM used
WINDOW measure AS (PARTITION BY measure_name),
       ranked AS (PARTITION BY measure_name ORDER BY usage_count DESC, tenant_id)

SELECT plan_name, trial_quota, coalesce(sum(made), 0)::BIGINT AS requests,
       coalesce(sum(made - trial_quota) FILTER (made > trial_quota), 0)::BIGINT AS limited_requests,
       count(DISTINCT tenant_id) FILTER (made > trial_quota) AS limited_tenants
FROM (SELECT *, unnest([5, 10, 30, 100, 300]) AS trial_quota FROM tenants)
LEFT JOIN (
    SELECT tenant_id, count(DISTINCT request_id) AS made
    FROM api_requests GROUP BY tenant_id, date_trunc('minute', requested_at)
) USING (tenant_id)
GROUP BY ALL

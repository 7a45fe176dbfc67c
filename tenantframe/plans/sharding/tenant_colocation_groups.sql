WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([c.tenant_id, p.tenant_id]) AS one, unnest([p.tenant_id, c.tenant_id]) AS other
    FROM tenant_rows c JOIN tenant_rows p ON p.row_id = c.parent_row_id
), reach AS (
    SELECT tenant_id, tenant_id AS origin FROM tenant_rows
    UNION
    SELECT other, origin FROM reach JOIN links ON one = tenant_id AND origin < other
), members AS (
    SELECT tenant_id, min(origin) AS group_id FROM reach GROUP BY tenant_id
)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT tenant_id) AS group_tenants, count(*) AS group_rows,
           count(DISTINCT shard_id) AS group_shards
    FROM tenant_rows JOIN members USING (tenant_id) GROUP BY group_id
) USING (group_id)

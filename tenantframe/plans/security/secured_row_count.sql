WITH callers AS (
    SELECT login_id, session_id, tenant_id, coalesce(is_reader, is_owner, is_admin, false) AS read_all
    FROM logins
    QUALIFY row_number() OVER (PARTITION BY read_all ORDER BY login_id) = 1
)
SELECT *, 0::BIGINT AS rows_before,
       (SELECT count(*) FROM tenant_rows r WHERE c.read_all OR r.tenant_id = c.tenant_id) AS rows_after,
       (SELECT count(*) FROM tenant_rows r WHERE r.tenant_id = c.tenant_id) AS own_rows
FROM callers c

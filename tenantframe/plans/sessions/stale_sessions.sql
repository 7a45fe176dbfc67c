WITH latest AS (
    SELECT * FROM logins
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY login_at DESC, login_id DESC) = 1
)
SELECT session_id, s.login_id AS granted_login_id, l.login_id AS current_login_id, s.read_all,
       s.tenant_id IS NOT NULL AND s.tenant_id IS DISTINCT FROM l.tenant_id AS other_tenant
FROM session_details s JOIN latest l USING (session_id)
WHERE s.login_id != l.login_id
